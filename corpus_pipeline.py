"""From raw documents to token ids for training.

Each stage takes (spark, docs, data_dir) and returns what is left of the documents; the
last one returns their tokens.  ``run`` stores every stage's result and reads it back, so
a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bpe, language_id, mixing, near_duplicates, secrets
from kestrel.session import run_dir
from kestrel.sources.tables import read_table

#: Mean probability below which a text is in none of the known languages.
LEAST_LANGUAGE_SCORE = 0.35
#: Words whose tokens a Python worker keeps, few enough to leave room for the other stages.
REMEMBERED_WORDS = 200_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labelled ones teach.

    A null or empty text has no letters.  Repeated rows are judged alike, and the documents'
    own columns come back as they are, whatever their names.
    """
    network = language_id.train_network(docs)
    own = {c: f"own_{c}" for c in docs.columns if c != "text"}
    seen = language_id.identify_languages(docs.withColumnsRenamed(own), network)
    known = (F.col("lang_pred") != language_id.NO_LANGUAGE) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return seen.where(known).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group whose texts share four fifths of their shingles.

    Texts without words are like no other and stay.  Rows that repeat a dropped document's
    id go with it.
    """
    gone = near_duplicates.link_near_duplicates(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark of their kind; null texts stay null."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the sources, block by block, to their target weights.

    Documents without words have no place in the mix, and equal rows share one.
    """
    return mixing.mixed_texts(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, source, ids (little-endian 32-bit integers) and n_tokens of every piece of text; a null text has none."""
    return bpe.encode(docs, keep=["doc_id", "source"], remembered=REMEMBERED_WORDS)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
