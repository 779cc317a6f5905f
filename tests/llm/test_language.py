import os

from pyspark.sql import functions as F

from kestrel.llm import language_id
from kestrel.sources.tables import read_table


def test_held_out_accuracy_and_texts_without_letters(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    network = language_id.train_network(docs.where(~language_id.held_out()))
    got = language_id.identify_languages(docs.where(language_id.held_out() & F.col("lang").isNotNull()), network, keep=["lang"]).toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.95 and got.score.between(0, 1).all()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r)[1:] for r in language_id.identify_languages(odd, network).collect()} == {("und", 0.0)}
    assert language_id.train_network(docs.limit(0)) is None
