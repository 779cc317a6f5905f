"""Content-based film recommendation from TF-IDF vectors of the overviews.

Overviews are tokenised on the JVM (lower-case, runs of two or more letters,
digits or underscores, stop words removed), term counts are folded per film
before anything is shuffled by term, and weights are normalised per film.

Nearest films need the score of every pair of films.  Joining the weights on
term would list every pair of films sharing a term, which for a common term is
most of the catalogue in one task.  Instead films are hashed into blocks of
bounded size and every pair of blocks is scored in one Arrow task as a sparse
product (numpy), keeping only each film's best candidates; a final window per
film merges the candidates of its blocks.  Each task's work is bounded by the
block size, whatever the term frequencies.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import sparse_scores as S
from kestrel.operators.ordering import materialize
from kestrel.session import run_dir
from kestrel.sources.io import store_table
from kestrel.sources.tables import read_table

# A token is a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]{2,}"


def english_stop_words() -> list[str]:
    """Spark ML's standard English stop-word list."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def term_counts(docs: DataFrame, id_col: str, text_col: str, stop_words: list[str] | None = None) -> DataFrame:
    """(id, term, count) for every term of every document; null text counts as empty."""
    words = english_stop_words() if stop_words is None else list(stop_words)
    tokens = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    if words:
        tokens = F.filter(tokens, lambda t: ~t.isin(words))
    exploded = docs.select(F.col(id_col), F.explode(tokens).alias("term"))
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("count"))


def vocabulary_of(counts: DataFrame, n_docs: int) -> DataFrame:
    """(term, document_frequency, idf) with smoothed idf = ln((1 + N) / (1 + df)) + 1."""
    return (counts.groupBy("term").agg(F.count(F.lit(1)).alias("document_frequency"))
                  .withColumn("idf", F.log((1.0 + n_docs) / (1.0 + F.col("document_frequency"))) + 1.0))


def tfidf_of(docs: DataFrame, id_col: str, text_col: str, stop_words: list[str] | None = None) -> DataFrame:
    """(id, term, weight): count x idf, scaled to unit Euclidean length per document."""
    n_docs = docs.count()
    counts = term_counts(docs, id_col, text_col, stop_words)
    vocab = vocabulary_of(counts, n_docs).select("term", "idf")
    raw = counts.join(vocab, "term").select(id_col, "term", (F.col("count") * F.col("idf")).alias("_raw"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("_raw") / norm).alias("weight"))


def tfidf(spark: SparkSession, data_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """TF-IDF weight of every (film, term) of the film overviews."""
    return tfidf_of(read_table(spark, data_dir, "films"), "movie_id", "overview", stop_words)


def vocabulary(spark: SparkSession, data_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """Every overview term with its document frequency and idf."""
    films = read_table(spark, data_dir, "films")
    n_docs = films.count()
    return vocabulary_of(term_counts(films, "movie_id", "overview", stop_words), n_docs)


def nearest_by_weights(weights: DataFrame, id_col: str, k: int = 10, block_size: int = 1024) -> DataFrame:
    """(id, neighbour_id, score, rank): each item's ``k`` best items by dot product of weights.

    Items are hashed into ``ceil(items / block_size)`` blocks; each block is sent
    to every block pair it belongs to (once per pair, so once per block), and
    each pair is scored in one task.
    """
    weights = materialize(weights.select(F.col(id_col).alias("movie_id"), "term", "weight"))
    n_items = weights.select("movie_id").distinct().count()
    n_blocks = max(1, math.ceil(n_items / block_size))
    tagged = weights.withColumn("_b", F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks)).cast("int"))
    as_left = tagged.select("*", F.lit(0).alias("_side"), F.col("_b").alias("_bl"),
                            F.explode(F.sequence(F.col("_b"), F.lit(n_blocks - 1))).alias("_br"))
    as_right = tagged.select("*", F.lit(1).alias("_side"),
                             F.explode(F.filter(F.sequence(F.lit(0), F.col("_b")), lambda x: x < F.col("_b")))
                             .alias("_bl"), F.col("_b").alias("_br"))
    copies = as_left.unionByName(as_right).drop("_b")
    cand = copies.groupBy("_bl", "_br").applyInPandas(
        S.pair_candidates(k), "movie_id long, neighbour_id long, score double, _key double")
    w = Window.partitionBy("movie_id").orderBy(F.col("_key").desc(), F.col("neighbour_id"))
    ranked = cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(F.col("movie_id").alias(id_col), "neighbour_id", "score", "rank")


def cosine_similarity(spark: SparkSession, data_dir: str, k: int = 10, block_size: int = 1024,
                      out_dir: str | None = None) -> DataFrame:
    """Each film's ``k`` nearest films by cosine similarity of overview TF-IDF, stored as a table."""
    table = nearest_by_weights(tfidf(spark, data_dir), "movie_id", k, block_size)
    return store_table(table, out_dir or run_dir(spark, "cosine_similarity"))


def content_recommend(spark: SparkSession, data_dir: str, title: str | None = None,
                      n: int = 10) -> DataFrame:
    """The ``n`` films whose overviews are most similar to the film called ``title``.

    The query film is the one with that exact title and the largest movie_id.  By default the
    title is that of the film with most votes among those with an overview.
    Its vector holds the terms of a single overview, so it is broadcast; every
    other film is scored by one join on term and one aggregation.
    """
    films = read_table(spark, data_dir, "films")
    if title is None:
        first = films.where(F.length("overview") > 0).orderBy(F.col("vote_count").desc_nulls_last(), "movie_id").first()
        title = first["title"] if first else ""
    weights = materialize(tfidf_of(films, "movie_id", "overview"))
    query_id = films.where(F.col("title") == F.lit(title)).agg(F.max("movie_id").alias("_qid"))
    query = (weights.join(query_id, F.col("movie_id") == F.col("_qid"))
                    .select("_qid", "term", F.col("weight").alias("_qw")))
    scored = (weights.join(F.broadcast(query), "term")
                     .where(F.col("movie_id") != F.col("_qid"))
                     .groupBy("movie_id").agg(F.sum(F.col("weight") * F.col("_qw")).alias("score"))
                     .where(F.col("score") > 0)
                     .withColumn("_key", F.round("score", 10)))
    top = scored.orderBy(F.col("_key").desc(), "movie_id").limit(n)
    w = Window.orderBy(F.col("_key").desc(), "movie_id")
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return (ranked.join(films.select("movie_id", "title"), "movie_id")
                  .select("rank", "movie_id", "title", "score"))
