"""Film ratings corrected for how strict or lenient the raters are.

Every user and every film has an offset from the overall mean, and large offsets cost a
penalty.  Given the films' offsets, the users' follow at once, which leaves a linear system
with one unknown per film.  Conjugate gradients solve it: each step is one pass over the
ratings without a shuffle of them, and only one number per film comes back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.offset_sums import through_users
from kestrel.operators.ordering import materialize, with_position
from kestrel.sources.tables import read_table

#: Part of the right-hand side that may stay unexplained.
TOLERANCE = 1e-10


def film_offsets(users: DataFrame, counts: np.ndarray, surplus: np.ndarray, penalty: float) -> np.ndarray:
    """The films' best offsets, by position.

    ``users`` has a list ``films`` of positions per user; ``counts`` are the films' users, and
    ``surplus`` what the films' ratings add up to beyond their users' own level.
    """
    def apply(x: np.ndarray) -> np.ndarray:
        back = np.zeros(len(x))
        sums = users.mapInArrow(through_users(x, penalty), "film long, amount double").groupBy("film").agg(F.sum("amount").alias("amount")).toPandas()
        back[sums["film"].to_numpy(dtype=int)] = sums["amount"]
        return (counts + penalty) * x - back

    x, left = np.zeros(len(counts)), surplus.copy()
    scaled = left / (counts + penalty)
    step, fit = scaled, left @ scaled
    goal = TOLERANCE ** 2 * fit
    for _ in range(2 * len(counts) + 10):
        if fit <= goal:
            return x
        moved = apply(step)
        length = fit / (step @ moved)
        x, left = x + length * step, left - length * moved
        scaled = left / (counts + penalty)
        fit, before = left @ scaled, fit
        step = scaled + fit / before * step
    raise RuntimeError("the films' offsets did not converge; use a larger penalty")


def adjusted_ratings(films: DataFrame, ratings: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Users, mean rating and adjusted rating of every rated film; a user's ratings of one film count as their mean."""
    rated = materialize(ratings.join(films.select("movie_id"), "movie_id", "left_semi")
                        .groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating")))
    mean = rated.agg(F.avg("rating")).first()[0]
    index = materialize(with_position(rated.groupBy("movie_id").agg(F.count("*").alias("n_users"), F.avg("rating").alias("mean_rating")),
                                      ["movie_id"], name="film").withColumn("film", F.col("film") - 1))
    if mean is None:
        return index.select("movie_id", "n_users", "mean_rating", F.col("mean_rating").alias("adjusted_rating"))
    users = materialize(rated.join(index.select("movie_id", "film"), "movie_id").groupBy("user_id")
                        .agg(F.collect_list("film").alias("films"), F.sum(F.col("rating") - mean).alias("beyond")))
    level = users.select(F.explode("films").alias("film"), (F.col("beyond") / (F.size("films") + float(penalty))).alias("level"))
    start = (level.groupBy("film").agg(F.sum("level").alias("level")).join(index, "film")
             .select("film", "n_users", (F.col("n_users") * (F.col("mean_rating") - mean) - F.col("level")).alias("surplus"))
             .toPandas().sort_values("film"))
    offsets = film_offsets(users.select("films"), start["n_users"].to_numpy(float), start["surplus"].to_numpy(), float(penalty))
    found = films.sparkSession.createDataFrame(list(enumerate(offsets.tolist())), "film long, offset double")
    return index.join(found, "film").select("movie_id", "n_users", "mean_rating", (F.col("offset") + mean).alias("adjusted_rating"))


def rater_adjusted_rating(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """Rate every film fairly: correct its mean rating for how strict or lenient its raters are."""
    return adjusted_ratings(read_table(spark, data_dir, "films"), read_table(spark, data_dir, "film_ratings"), penalty)
