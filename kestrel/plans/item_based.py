"""Item-based film recommendation from user ratings of frequently rated titles.

Films that share a title are pooled.  A title's popularity is counted from
per-film rating counts (aggregated before the join to the catalogue), so a
film with a third of all ratings is a single row by the time it meets the
catalogue.  Correlations with the query title come from one join on user and
Spark's ``count`` and ``corr`` aggregates per title, never from a user-by-title
matrix.

Recommendations for all users need the correlations of all pairs of titles.  Those come
from sums gathered block by block (``functions/rating_sums.py``), and a user's list is
found by position in the list of their favourite, not by trying all titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.rating_sums import SUMS, TITLES, pair_sums
from kestrel.operators.ordering import materialize, with_position
from kestrel.session import run_dir
from kestrel.sources.io import store_table
from kestrel.sources.tables import read_table

#: Users are split so that a task holds at most about so many ratings (24 bytes each).
RATINGS_PER_TASK = 2_000_000


def popular_titles(films: DataFrame, ratings: DataFrame, min_count: int = 1000) -> DataFrame:
    """Titles whose row count in films LEFT JOIN ratings exceeds ``min_count``.

    A film contributes its number of ratings, or one when it has none.
    """
    per_film = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = (films.select("movie_id", "title").join(per_film, "movie_id", "left")
                   .groupBy("title").agg(F.sum(F.coalesce(F.col("_n"), F.lit(1))).alias("n_ratings")))
    return counts.where(F.col("n_ratings") > min_count)


def user_title_ratings(films: DataFrame, ratings: DataFrame, min_count: int = 1000) -> DataFrame:
    """(user_id, title, rating): a user's mean rating of each popular title."""
    titled = ratings.join(films.select("movie_id", "title"), "movie_id")
    kept = popular_titles(films, ratings, min_count).select("title")
    return (titled.join(kept, "title", "left_semi")
                  .groupBy("user_id", "title").agg(F.avg("rating").alias("rating")))


def user_item_ratings(spark: SparkSession, data_dir: str, min_count: int = 1000) -> DataFrame:
    """Long user-by-title rating table of the titles rated more than ``min_count`` times."""
    return user_title_ratings(read_table(spark, data_dir, "films"), read_table(spark, data_dir, "film_ratings"),
                              min_count)


def correlated_titles(table: DataFrame, title: str, min_overlap: int = 2, n: int = 10) -> DataFrame:
    """(rank, title, corr, n_users): the ``n`` titles whose ratings correlate most with ``title``'s.

    Pairs of ratings come from joining each user's ratings of other titles with
    that user's rating of the query title.  Pearson r is undefined (null) when
    either side is constant; such titles are dropped.
    """
    query = table.where(F.col("title") == F.lit(title)).select("user_id", F.col("rating").alias("_q"))
    stats = (table.where(F.col("title") != F.lit(title)).join(query, "user_id")
                  .groupBy("title").agg(F.count(F.lit(1)).alias("n_users"),
                                        F.corr("rating", "_q").alias("corr")))
    kept = stats.where((F.col("n_users") >= min_overlap) & F.col("corr").isNotNull() & ~F.isnan("corr"))
    top = kept.orderBy(F.col("corr").desc(), "title").limit(n)
    w = Window.orderBy(F.col("corr").desc(), "title")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "title", "corr", "n_users")


def item_recommend(spark: SparkSession, data_dir: str, title: str | None = None,
                   min_overlap: int = 2, min_count: int = 50) -> DataFrame:
    """Ten popular titles whose user ratings correlate most with ``title``'s (by default the most rated title's)."""
    if title is None:
        most = popular_titles(read_table(spark, data_dir, "films"), read_table(spark, data_dir, "film_ratings"), min_count)
        first = most.orderBy(F.col("n_ratings").desc(), "title").first()
        title = first["title"] if first else ""
    table = materialize(user_item_ratings(spark, data_dir, min_count))
    return correlated_titles(table, title, min_overlap)


def title_search(spark: SparkSession, data_dir: str, keyword: str = "The", min_count: int = 50) -> DataFrame:
    """Popular titles containing ``keyword`` as a literal, case-sensitive substring."""
    films = read_table(spark, data_dir, "films")
    kept = popular_titles(films, read_table(spark, data_dir, "film_ratings"), min_count)
    return kept.where(F.col("title").contains(F.lit(keyword))).select("title")


def title_correlations(rated: DataFrame, min_overlap: int = 2) -> DataFrame:
    """(a, b, corr) for all ordered pairs of titles in ``rated(user_id, title_id, rating)`` with a correlation.

    ``title_id`` counts from 0 and ``rating`` is one value per user and title.  A pair needs
    ``min_overlap`` users who rated both, and ratings that vary on either side.
    """
    top, n = rated.agg(F.max("title_id"), F.count("*")).first()
    blocks, parts = (top or 0) // TITLES, 1 + n // RATINGS_PER_TASK
    block = F.floor(F.col("title_id") / TITLES)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks).cast("long"))).alias("_other")
    met = rated.select("user_id", "title_id", "rating", block.alias("_block"), other).select(
        F.least("_block", "_other").alias("low"), F.greatest("_block", "_other").alias("high"), "user_id", "title_id", "rating")
    part = F.pmod(F.xxhash64("user_id"), F.lit(parts))
    schema = "a long, b long, " + ", ".join(f"{s} double" for s in SUMS)
    sums = met.groupBy("low", "high", part).applyInArrow(pair_sums, schema).groupBy("a", "b").agg(*[F.sum(s).alias(s) for s in SUMS])
    spread_x, spread_y = (F.col("n") * F.col(f"s{v}{v}") - F.col(f"s{v}") ** 2 for v in "xy")
    varies = (spread_x > 1e-12 * F.col("n") * F.col("sxx")) & (spread_y > 1e-12 * F.col("n") * F.col("syy"))    # beyond rounding
    pairs = sums.where((F.col("n") >= min_overlap) & varies).select(
        "a", "b", ((F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / F.sqrt(spread_x) / F.sqrt(spread_y)).alias("corr"))
    return pairs.select("a", "b", "corr", F.explode(F.array(F.lit(False), F.lit(True))).alias("_turned")).select(
        F.when(F.col("_turned"), F.col("b")).otherwise(F.col("a")).alias("a"),
        F.when(F.col("_turned"), F.col("a")).otherwise(F.col("b")).alias("b"), "corr")


def recommend_to_users(films: DataFrame, ratings: DataFrame, min_count: int = 50, min_overlap: int = 2, n: int = 10) -> DataFrame:
    """For every user the ``n`` unrated popular titles that correlate most with the title they liked best.

    That is the popular title with their highest mean rating, the latest rated and then the
    first by name among equals.  Correlations are compared to 10 decimals, ties by title.
    A user without a popular title gets no rows.
    """
    titles = materialize(with_position(popular_titles(films, ratings, min_count).select("title"), ["title"], name="title_id")
                         .select("title", (F.col("title_id") - 1).alias("title_id")))       # in order of the titles
    catalogue = films.select("movie_id", "title").join(titles, "title").select("movie_id", "title_id")
    rated = materialize(ratings.join(catalogue, "movie_id").groupBy("user_id", "title_id")
                        .agg(F.avg("rating").alias("rating"), F.max("rated_at").alias("last")))
    liked = materialize(rated.groupBy("user_id").agg(F.max_by("title_id", F.struct("rating", "last", -F.col("title_id"))).alias("liked")))
    order = Window.partitionBy("liked").orderBy(F.round("corr", 10).desc(), "b")
    lists = materialize(title_correlations(rated.select("user_id", "title_id", "rating"), min_overlap)
                        .join(liked.select(F.col("liked").alias("a")).distinct(), "a")
                        .withColumnRenamed("a", "liked").withColumn("place", F.row_number().over(order)))
    # the places that a user's own titles take in the favourite's list leave the first n others free
    taken = (rated.select("user_id", F.col("title_id").alias("b")).join(liked, "user_id").join(lists, ["liked", "b"])
             .groupBy("user_id").agg(F.collect_list("place").alias("taken")))
    users = liked.join(taken, "user_id", "left").withColumn("taken", F.coalesce("taken", F.expr("array()")))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("taken") + n), "taken"), 1, n)
    picked = users.select("user_id", "liked", F.posexplode(free).alias("rank", "place")).join(lists, ["liked", "place"])
    return (picked.join(titles.select(F.col("title_id").alias("b"), "title"), "b")
            .join(titles.select(F.col("title_id").alias("liked"), F.col("title").alias("liked_title")), "liked")
            .select("user_id", (F.col("rank") + 1).alias("rank"), "title", "liked_title", "corr"))


def user_recommend(spark: SparkSession, data_dir: str, min_count: int = 50, min_overlap: int = 2) -> DataFrame:
    """Ten films for every user, by rating correlation with the title they liked best."""
    return recommend_to_users(read_table(spark, data_dir, "films"), read_table(spark, data_dir, "film_ratings"), min_count, min_overlap)


def user_genre_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number and mean of every user's ratings per genre.

    A rating counts in full for each genre of its film.  One row per user, with a map from
    genre to mean rating, is stored in ``out_dir`` (by default a new folder below the
    session's shared one), for jobs that look users up.
    """
    genres = F.array_distinct(F.filter(F.split("genres", r"\|"), lambda g: g != ""))
    films = read_table(spark, data_dir, "films").select("movie_id", genres.alias("genres"))
    profile = materialize(read_table(spark, data_dir, "film_ratings").join(films, "movie_id")
                          .select("user_id", F.explode("genres").alias("genre"), "rating")
                          .groupBy("user_id", "genre").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")))
    maps = profile.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("genre", "mean_rating"))).alias("mean_ratings"))
    store_table(maps, out_dir or run_dir(spark, "user_genre_profile"))
    return profile
