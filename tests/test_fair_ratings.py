"""Adjusted film ratings against the least-squares solution of the full system."""

import numpy as np
import pytest

from kestrel.plans import fair_ratings
from kestrel.sources.tables import read_table


@pytest.mark.parametrize("folder,penalty", [("sf0.001", 1.0), ("odd", 0.3)])
def test_offsets_minimise_the_penalised_error(spark, data_root, folder, penalty):
    films, ratings = (read_table(spark, f"{data_root}/{folder}", t) for t in ("films", "film_ratings"))
    known = set(films.toPandas()["movie_id"])
    rated = ratings.toPandas().query("movie_id in @known").groupby(["user_id", "movie_id"])["rating"].mean().reset_index()
    users, films_rated = rated["user_id"].unique(), np.sort(rated["movie_id"].unique())
    design = np.zeros((len(rated), len(users) + len(films_rated)))
    at = np.arange(len(rated))
    design[at, rated["user_id"].map({u: i for i, u in enumerate(users)})] = 1
    design[at, len(users) + np.searchsorted(films_rated, rated["movie_id"])] = 1
    mean = rated["rating"].mean()
    best = np.linalg.solve(design.T @ design + penalty * np.eye(design.shape[1]), design.T @ (rated["rating"] - mean))
    got = fair_ratings.adjusted_ratings(films, ratings, penalty).toPandas().sort_values("movie_id")
    assert got["movie_id"].tolist() == films_rated.tolist()
    assert np.allclose(got["adjusted_rating"], mean + best[len(users):], atol=1e-8)
    own = rated.groupby("movie_id")["rating"].agg(["size", "mean"])
    assert got["n_users"].tolist() == own["size"].tolist() and np.allclose(got["mean_rating"], own["mean"])


def test_without_ratings_no_film_is_rated(spark, small_dir):
    films, ratings = (read_table(spark, small_dir, t) for t in ("films", "film_ratings"))
    assert fair_ratings.adjusted_ratings(films, ratings.where("false")).count() == 0
