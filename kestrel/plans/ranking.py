"""Rating and ranking scores for courses, films and reviews.

Course ratings weight reviews by age band and by how much of the course the
reviewer watched; sorting scores blend rescaled counts, star ratings and a
Bayesian lower bound of the star histogram; films are shrunk toward the
catalogue mean; reviews are ordered by the Wilson lower bound of their up-votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import (elapsed_days, minmax_scaled, parse_text_time, star_lower_bound,
                                       ts_literal, wilson_lower_bound)
from kestrel.operators.ordering import with_position
from kestrel.session import run_dir
from kestrel.sources.io import store_table
from kestrel.sources.tables import read_table

DEFAULT_AS_OF = "2023-12-11 00:00:00"
Z95 = 1.959963984540054  # two-sided 95% standard normal quantile
TIME_WEIGHTS = (28, 26, 24, 22)
USER_WEIGHTS = (22, 24, 26, 28)
AGE_BANDS = (30, 90, 180)        # days: <= 30, (30, 90], (90, 180], > 180
PROGRESS_BANDS = (10, 45, 75)    # percent watched: <= 10, (10, 45], (45, 75], > 75
SORT_WEIGHTS = (32, 26, 42)      # comment count, purchase count, rating
HYBRID_WEIGHTS = (60, 40)        # Bayesian bound, weighted sorting score


def z_for(confidence: float) -> float:
    """Two-sided standard normal quantile for a confidence level."""
    if abs(confidence - 0.95) < 1e-15:
        return Z95
    from statistics import NormalDist
    return NormalDist().inv_cdf(1 - (1 - confidence) / 2)


def _band_means(x: F.Column, rating: F.Column, cuts) -> list[F.Column]:
    lo1, lo2, lo3 = cuts
    conds = [x <= lo1, (x > lo1) & (x <= lo2), (x > lo2) & (x <= lo3), x > lo3]
    return [F.avg(F.when(c, rating)) for c in conds]


def _weighted(means: list[F.Column], weights) -> F.Column:
    total = means[0] * weights[0]
    for m, w in zip(means[1:], weights[1:]):
        total = total + m * w
    return total / 100


def _review_days(reviews: DataFrame, as_of: str) -> F.Column:
    return elapsed_days(parse_text_time(F.col("reviewed_at")), ts_literal(as_of))


def course_ratings(reviews: DataFrame, as_of: str = DEFAULT_AS_OF, time_weights=TIME_WEIGHTS,
                   user_weights=USER_WEIGHTS) -> DataFrame:
    """Per course: time-weighted and progress-weighted ratings in one aggregate pass."""
    days = _review_days(reviews, as_of)
    t_means = _band_means(days, F.col("rating"), AGE_BANDS)
    u_means = _band_means(F.col("progress"), F.col("rating"), PROGRESS_BANDS)
    return reviews.groupBy("course_id").agg(
        _weighted(t_means, time_weights).alias("time_weighted_rating"),
        _weighted(u_means, user_weights).alias("user_weighted_rating"))


def time_weighted_rating(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         weights=TIME_WEIGHTS) -> DataFrame:
    """Course rating weighting recent reviews more, by four age bands."""
    reviews = read_table(spark, data_dir, "course_reviews")
    means = _band_means(_review_days(reviews, as_of), F.col("rating"), AGE_BANDS)
    return reviews.groupBy("course_id").agg(_weighted(means, weights).alias("time_weighted_rating"))


def user_weighted_rating(spark: SparkSession, data_dir: str, weights=USER_WEIGHTS) -> DataFrame:
    """Course rating weighting reviewers who watched more of the course more."""
    reviews = read_table(spark, data_dir, "course_reviews")
    means = _band_means(F.col("progress"), F.col("rating"), PROGRESS_BANDS)
    return reviews.groupBy("course_id").agg(_weighted(means, weights).alias("user_weighted_rating"))


def blended_rating(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                   time_w: float = 50, user_w: float = 50, out_dir: str | None = None) -> DataFrame:
    """Rate every reviewed course by blending its time- and progress-weighted ratings,
    and store the per-course rating table."""
    reviews = read_table(spark, data_dir, "course_reviews")
    names = read_table(spark, data_dir, "courses").select("course_id", "course_name")
    rated = (course_ratings(reviews, as_of).join(names, "course_id", "left")
             .withColumn("course_rating", F.col("time_weighted_rating") * time_w / 100
                         + F.col("user_weighted_rating") * user_w / 100)
             .select("course_id", "course_name", "time_weighted_rating", "user_weighted_rating", "course_rating"))
    return store_table(rated, out_dir or run_dir(spark, "blended_rating"))


def course_scores(courses: DataFrame, confidence: float = 0.95, sort_weights=SORT_WEIGHTS,
                  hybrid_weights=HYBRID_WEIGHTS) -> DataFrame:
    """Rescaled counts, weighted sorting score, Bayesian star bound and hybrid score per course."""
    ranges = courses.agg(F.min("comment_count").alias("_cmin"), F.max("comment_count").alias("_cmax"),
                         F.min("purchase_count").alias("_pmin"), F.max("purchase_count").alias("_pmax"))
    w1, w2, w3 = sort_weights
    scored = (courses.crossJoin(F.broadcast(ranges))
              .withColumn("comment_scaled", minmax_scaled(F.col("comment_count"), F.col("_cmin"), F.col("_cmax"), 1, 5))
              .withColumn("purchase_scaled", minmax_scaled(F.col("purchase_count"), F.col("_pmin"), F.col("_pmax"), 1, 5))
              .withColumn("weighted_sorting_score", F.col("comment_scaled") * w1 / 100
                          + F.col("purchase_scaled") * w2 / 100 + F.col("rating") * w3 / 100)
              .withColumn("bar_score", star_lower_bound([F.col(f"stars_{k}") for k in range(1, 6)], z_for(confidence)))
              .withColumn("hybrid_sorting_score", F.col("bar_score") * hybrid_weights[0] / 100
                          + F.col("weighted_sorting_score") * hybrid_weights[1] / 100))
    return scored.drop("_cmin", "_cmax", "_pmin", "_pmax")


def weighted_sort_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorting score blending rescaled comment and purchase counts with the rating."""
    return course_scores(read_table(spark, data_dir, "courses")).select(
        "course_id", "comment_scaled", "purchase_scaled", "weighted_sorting_score")


def bayesian_rating(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Lower credible bound of each course's mean star rating."""
    courses = read_table(spark, data_dir, "courses")
    return courses.select("course_id", star_lower_bound([F.col(f"stars_{k}") for k in range(1, 6)],
                                                        z_for(confidence)).alias("bar_score"))


def hybrid_sort_score(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Blend of the Bayesian star bound and the weighted sorting score."""
    return course_scores(read_table(spark, data_dir, "courses"), confidence).select(
        "course_id", "bar_score", "weighted_sorting_score", "hybrid_sorting_score")


def course_leaderboard(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k best courses of each category by hybrid score (ties by course id)."""
    scored = course_scores(read_table(spark, data_dir, "courses")).where(F.col("hybrid_sorting_score").isNotNull())
    w = Window.partitionBy("category").orderBy(F.col("hybrid_sorting_score").desc(), F.col("course_id"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
                  .select("category", "rank", "course_id", "course_name", "hybrid_sorting_score"))


def count_scaled_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average vote times the vote count rescaled to [1, 10]."""
    films = read_table(spark, data_dir, "films")
    r = films.agg(F.min("vote_count").alias("_lo"), F.max("vote_count").alias("_hi"))
    return (films.crossJoin(F.broadcast(r))
            .withColumn("vote_count_score", minmax_scaled(F.col("vote_count"), F.col("_lo"), F.col("_hi"), 1, 10))
            .select("movie_id", "vote_count_score",
                    (F.col("vote_average") * F.col("vote_count_score")).alias("average_count_score")))


def shrunk_ratings(films: DataFrame, m: float = 2500) -> DataFrame:
    c = films.agg(F.avg("vote_average").alias("_c"))
    v, r = F.col("vote_count"), F.col("vote_average")
    return (films.crossJoin(F.broadcast(c))
            .withColumn("weighted_rating", v / (v + m) * r + F.lit(m) / (v + m) * F.col("_c"))
            .drop("_c"))


def shrunk_rating(spark: SparkSession, data_dir: str, m: float = 2500) -> DataFrame:
    """Film rating shrunk toward the catalogue mean by its number of votes."""
    return shrunk_ratings(read_table(spark, data_dir, "films"), m).select("movie_id", "weighted_rating")


def film_top_by_genre(spark: SparkSession, data_dir: str, m: float = 2500, k: int = 10) -> DataFrame:
    """The k best films of each genre by shrunk rating (ties by movie id)."""
    films = shrunk_ratings(read_table(spark, data_dir, "films"), m)
    per_genre = films.select(F.explode(F.split("genres", r"\|")).alias("genre"), "movie_id", "title",
                             "weighted_rating")
    w = Window.partitionBy("genre").orderBy(F.col("weighted_rating").desc(), F.col("movie_id"))
    return (per_genre.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
                     .select("genre", "rank", "movie_id", "title", "weighted_rating"))


def review_sorting(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Reviews scored by vote difference, up-vote share and Wilson bound, ranked per course.

    The per-course ranking is range-partitioned on (course, score, id), so a
    course holding a large share of all reviews is spread over many tasks.
    """
    reviews = read_table(spark, data_dir, "course_reviews").dropDuplicates(["review_id"])
    up, down = F.col("helpful_yes"), F.col("helpful_no")
    n = up + down
    scored = reviews.select(
        "review_id", "course_id",
        (up - down).alias("score_pos_neg_diff"),
        F.when(n == 0, F.lit(0.0)).otherwise(up / n).alias("score_average_rating"),
        wilson_lower_bound(up, down, z_for(confidence)).alias("wilson_lower_bound"))
    # Order on the score rounded to 12 decimals, so that float noise does not break ties.
    ranked = with_position(scored, [F.round("wilson_lower_bound", 12).desc(), F.col("review_id")], ["course_id"],
                           name="rank")
    return ranked.select("review_id", "course_id", "score_pos_neg_diff", "score_average_rating",
                         "wilson_lower_bound", F.col("rank").cast("int").alias("rank"))


def film_star_rating(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Lower credible bound of each film's mean rating from a ten-level histogram."""
    ratings = read_table(spark, data_dir, "film_ratings").withColumn("_k", F.round(F.col("rating") * 2).cast("int"))
    counts = ratings.groupBy("movie_id").agg(*[F.count_if(F.col("_k") == k).alias(f"_n{k}") for k in range(1, 11)])
    cols = [F.col(f"_n{k}") for k in range(1, 11)]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return counts.select("movie_id", total.alias("n_ratings"),
                         star_lower_bound(cols, z_for(confidence)).alias("bar_score"))


_DAYS = "floor((epoch_us(TIMESTAMP '2023-12-11 00:00:00') - epoch_us(TRY_CAST(reviewed_at AS TIMESTAMP))) / 86400000000.0)"

TIME_WEIGHTED_RATING_SQL = f"""
SELECT course_id,
  (avg(rating) FILTER (WHERE {_DAYS} <= 30) * 28 + avg(rating) FILTER (WHERE {_DAYS} > 30 AND {_DAYS} <= 90) * 26
   + avg(rating) FILTER (WHERE {_DAYS} > 90 AND {_DAYS} <= 180) * 24 + avg(rating) FILTER (WHERE {_DAYS} > 180) * 22) / 100
  AS time_weighted_rating
FROM course_reviews GROUP BY course_id
"""

USER_WEIGHTED_RATING_SQL = """
SELECT course_id,
  (avg(rating) FILTER (WHERE progress <= 10) * 22 + avg(rating) FILTER (WHERE progress > 10 AND progress <= 45) * 24
   + avg(rating) FILTER (WHERE progress > 45 AND progress <= 75) * 26 + avg(rating) FILTER (WHERE progress > 75) * 28) / 100
  AS user_weighted_rating
FROM course_reviews GROUP BY course_id
"""

WEIGHTED_SORT_SCORE_SQL = """
WITH r AS (SELECT min(comment_count) cmin, max(comment_count) cmax, min(purchase_count) pmin, max(purchase_count) pmax FROM courses),
s AS (SELECT course_id, rating,
        CASE WHEN cmax = cmin THEN 1.0 ELSE 1 + 4.0 * (comment_count - cmin) / (cmax - cmin) END AS comment_scaled,
        CASE WHEN pmax = pmin THEN 1.0 ELSE 1 + 4.0 * (purchase_count - pmin) / (pmax - pmin) END AS purchase_scaled
      FROM courses, r)
SELECT course_id, comment_scaled, purchase_scaled,
       comment_scaled * 32 / 100 + purchase_scaled * 26 / 100 + rating * 42 / 100 AS weighted_sorting_score
FROM s
"""

_BAR5 = """
CASE WHEN n = 0 THEN 0.0 ELSE
  mu - 1.959963984540054 * sqrt((m2 - mu * mu) / (n + 5 + 1)) END"""

BAYESIAN_RATING_SQL = """
WITH c AS (SELECT course_id, stars_1 + stars_2 + stars_3 + stars_4 + stars_5 AS n,
                  stars_1 AS s1, stars_2 AS s2, stars_3 AS s3, stars_4 AS s4, stars_5 AS s5 FROM courses),
w AS (SELECT course_id, n,
        (1.0 * (s1 + 1) + 2.0 * (s2 + 1) + 3.0 * (s3 + 1) + 4.0 * (s4 + 1) + 5.0 * (s5 + 1)) / (n + 5) AS mu,
        (1.0 * (s1 + 1) + 4.0 * (s2 + 1) + 9.0 * (s3 + 1) + 16.0 * (s4 + 1) + 25.0 * (s5 + 1)) / (n + 5) AS m2
      FROM c)
SELECT course_id, """ + _BAR5 + """ AS bar_score FROM w
"""

COUNT_SCALED_SCORE_SQL = """
SELECT movie_id, vcs AS vote_count_score, vote_average * vcs AS average_count_score FROM (
  SELECT movie_id, vote_average,
         CASE WHEN hi = lo THEN 1.0 ELSE 1 + 9 * (vote_count - lo) / (hi - lo) END AS vcs
  FROM films, (SELECT min(vote_count) lo, max(vote_count) hi FROM films))
"""

SHRUNK_RATING_SQL = """
SELECT movie_id, vote_count / (vote_count + 2500) * vote_average + 2500 / (vote_count + 2500) * c AS weighted_rating
FROM films, (SELECT avg(vote_average) AS c FROM films)
"""

FILM_TOP_BY_GENRE_SQL = """
WITH s AS (SELECT movie_id, title, genres,
                  vote_count / (vote_count + 2500) * vote_average + 2500 / (vote_count + 2500) * c AS weighted_rating
           FROM films, (SELECT avg(vote_average) AS c FROM films)),
g AS (SELECT unnest(string_split(genres, '|')) AS genre, movie_id, title, weighted_rating FROM s)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, weighted_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY weighted_rating DESC, movie_id) AS rank FROM g)
WHERE rank <= 10
"""

REVIEW_SORTING_SQL = """
WITH r AS (SELECT DISTINCT review_id, course_id, helpful_yes AS up, helpful_no AS down FROM course_reviews),
s AS (SELECT review_id, course_id, up - down AS score_pos_neg_diff,
        CASE WHEN up + down = 0 THEN 0.0 ELSE up / (up + down) END AS score_average_rating,
        CASE WHEN up + down = 0 OR up = 0 THEN 0.0 ELSE
          (up / (up + down) + 3.841458820694124 / (2 * (up + down))
           - 1.959963984540054 * sqrt((up / (up + down) * (1 - up / (up + down)) + 3.841458820694124 / (4 * (up + down))) / (up + down)))
          / (1 + 3.841458820694124 / (up + down)) END AS wilson_lower_bound
      FROM r)
SELECT *, CAST(row_number() OVER (PARTITION BY course_id ORDER BY round(wilson_lower_bound, 12) DESC, review_id) AS INTEGER) AS rank FROM s
"""

FILM_STAR_RATING_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n,
  """ + ",\n  ".join(f"count(*) FILTER (WHERE round(rating * 2) = {k}) AS n{k}" for k in range(1, 11)) + """
  FROM film_ratings GROUP BY movie_id),
w AS (SELECT movie_id, n,
  (""" + " + ".join(f"{k}.0 * (n{k} + 1)" for k in range(1, 11)) + """) / (n + 10) AS mu,
  (""" + " + ".join(f"{k * k}.0 * (n{k} + 1)" for k in range(1, 11)) + """) / (n + 10) AS m2 FROM c)
SELECT movie_id, n AS n_ratings, mu - 1.959963984540054 * sqrt((m2 - mu * mu) / (n + 10 + 1)) AS bar_score FROM w
"""
