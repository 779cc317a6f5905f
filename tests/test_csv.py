from kestrel.sources.io import read_csv, write_csv


def test_empty_text_null_and_quotes_survive(spark, out_dir):
    rows = spark.createDataFrame([("", 1), (None, 2), ('""', 3), ('a "b", c', 4), (" x ", None)], "text string, n int")
    write_csv(rows, out_dir + "/t")
    back = read_csv(spark, out_dir + "/t", rows.schema)
    key = lambda r: (r.n is None, r.n)
    assert sorted(back.collect(), key=key) == sorted(rows.collect(), key=key)


def test_long_tables_are_read_by_several_tasks(spark, out_dir):
    rows = spark.range(600_000).coalesce(1)
    write_csv(rows, out_dir + "/t")
    back = read_csv(spark, out_dir + "/t", rows.schema)
    assert len(back.inputFiles()) == 3 and back.distinct().count() == 600_000
