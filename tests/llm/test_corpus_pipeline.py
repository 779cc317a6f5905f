"""The stages of the corpus pipeline one after another, on small tables with columns that clash with the stages' own."""

from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.sources.tables import read_table

CLASHING = ("score", "lang_pred", "shard", "place", "first_word", "component_id", "size")


def test_stages_keep_columns_and_take_effect(spark, small_dir, out_dir):
    docs = read_table(spark, small_dir, "documents")
    for c in CLASHING:
        docs = docs.withColumn(c, F.concat(F.lit(c), F.col("doc_id")))
    text = docs.orderBy(F.length("text").desc()).first().text
    # Made up: a copy of a document, a credential, and texts that no language claims.
    odd = [(9001, text), (9002, text + ' password = "kT9vQ2xLw8Zr4"'), (9003, None), (9004, "12 34 !"), (9005, "")]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    seen = {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_dir).write.parquet(f"{out_dir}/{i}")
        before, docs = docs, spark.read.parquet(f"{out_dir}/{i}")
        seen[name] = docs.collect()
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == before.columns
            assert all(r[c] in (None, f"{c}{r.doc_id}") for r in seen[name] for c in CLASHING)
    ids = {name: {r.doc_id for r in rows} for name, rows in seen.items()}
    assert {9001, 9002} <= ids["language ID"] and not {9003, 9004, 9005} & ids["language ID"]
    assert not {9001, 9002} & ids["near duplicates"] and len(ids["near duplicates"]) > 100
    assert not any("AKIA" in r.text for r in seen["secrets"]) and ids["secrets"] == ids["near duplicates"]
    assert len(seen["tokens"]) == len(seen["source mix"]) and all(len(r.ids) == 4 * r.n_tokens > 0 for r in seen["tokens"])
