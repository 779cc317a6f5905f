import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.plans import ingest, rfm
from kestrel.sources.tables import AB_OBSERVATIONS, INVOICE_LINES, read_table
from kestrel.streaming import jobs
from kestrel.streaming.upsert import MergedTable

T0 = dt.datetime(2023, 1, 1, 10, 0, 0, 123456)


def _line(invoice, code, qty, day, price, cust, country, ingested_day, desc="MUG, \"RED\" é"):
    return (invoice, code, desc, qty, T0 + dt.timedelta(days=day), price, cust, country,
            T0 + dt.timedelta(days=ingested_day))


# Made-up invoice lines in three deliveries: resends, a cancellation, invalid
# lines and a line that arrives 20 days after its invoice date.
DELIVERIES = [
    [_line("100", "A1", 2, 0, 1.5, 7, "France", 0), _line("100", "B2", 1, 0, 3.25, 7, "France", 0),
     _line("101", "A1", 5, 1, 1.5, 8, "Spain", 1), _line("X9", "A1", 1, 1, 1.0, 8, "Spain", 1),
     _line("102", "  ", 1, 1, 1.0, 8, "Spain", 1)],
    [_line("100", "A1", 2, 0, 1.5, 7, "France", 2), _line("C103", "A1", -2, 2, 1.5, 7, "France", 2),
     _line("104", "C3", 1, 2, 0.1, None, "France", 2, desc=None), _line("104", "C3", 1, 2, 0.1, None, "France", 2)],
    [_line("105", "A1", 3, 3, 1.5, 8, "Spain", 23), _line("101", "A1", 5, 1, 1.5, 8, "Spain", 24),
     _line("106", "D4", 1, 24, 2.0, 7, "France", 24)],
]


def _land(spark, folder, rows_per_file, schema):
    for i, rows in enumerate(rows_per_file):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part_{i:03d}")


def _run_in_two_stops(spark, tmp, rows_per_file, schema, start):
    landing = f"{tmp}/landing"
    _land(spark, landing, rows_per_file[:1], schema)
    for q in _as_list(start(f"{landing}/*")):
        q.awaitTermination()
    for i, rows in enumerate(rows_per_file[1:], 1):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/part_{i:03d}")
    for q in _as_list(start(f"{landing}/*")):
        q.awaitTermination()
        assert q.exception() is None


def _as_list(q):
    return q if isinstance(q, list) else [q]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_splits_lines_and_keeps_the_multiset(spark, data_root, out_dir):
    src = read_table(spark, f"{data_root}/odd", "invoice_lines")
    clean = ingest.retail_ingest(spark, f"{data_root}/odd", out_dir=out_dir)
    bad = ingest.quarantine(spark, out_dir)
    assert bad.where(F.col("reason").isNull()).count() == 0
    both = clean.unionByName(bad.drop("reason"))
    assert both.exceptAll(src).count() == 0 and src.exceptAll(both).count() == 0


def test_ingest_rules(spark, out_dir):
    rows = [r for batch in DELIVERIES for r in batch]
    clean = ingest.ingest_lines(spark.createDataFrame(rows, INVOICE_LINES), out_dir)
    reasons = {r["invoice"]: r["reason"] for r in ingest.quarantine(spark, out_dir).collect()}
    assert reasons == {"X9": "bad invoice", "102": "empty stock_code"}
    assert clean.count() == len(rows) - 2


def test_csv_round_trip_is_exact(spark, data_root, out_dir):
    src = read_table(spark, f"{data_root}/odd", "invoice_lines")
    back = ingest.csv_roundtrip(spark, f"{data_root}/odd", out_dir=out_dir + "/csv")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_stream_ingest_drops_resends_and_survives_restart(spark, out_dir):
    out = out_dir + "/ingest"
    _run_in_two_stops(spark, out_dir, DELIVERIES, INVOICE_LINES, lambda src: jobs.start_invoice_ingest(spark, src, out))
    valid, _ = ingest.split_valid(spark.createDataFrame([r for b in DELIVERIES for r in b], INVOICE_LINES))
    want = (valid.groupBy(*jobs.LINE_KEY).agg(F.min("ingested_at").alias("ingested_at"))
                 .select(*INVOICE_LINES.fieldNames()))
    assert _rows(jobs.ingest_clean_table(spark, out)) == _rows(want)
    assert jobs.ingest_quarantine(spark, out).count() == 2


def test_stream_rfm_equals_batch(spark, out_dir):
    out = out_dir + "/rfm"
    _run_in_two_stops(spark, out_dir, DELIVERIES, INVOICE_LINES,
                      lambda src: jobs.start_rfm(spark, src, out, n_buckets=4))
    whole = spark.createDataFrame([r for b in DELIVERIES for r in b], INVOICE_LINES)
    assert _rows(jobs.rfm_table(spark, out)) == _rows(rfm.rfm_metrics_from_lines(whole))


def test_daily_sales_count_late_lines(spark, out_dir):
    out = out_dir + "/daily"
    _run_in_two_stops(spark, out_dir, DELIVERIES, INVOICE_LINES, lambda src: jobs.start_daily_sales(spark, src, out))
    got = {(r["day"], r["country"]): (r["revenue"], r["n_invoices"], r["n_lines"])
           for r in jobs.daily_sales_table(spark, out).collect()}
    day0, day1 = T0.date(), (T0 + dt.timedelta(days=1)).date()
    assert got[(day0, "France")] == (pytest.approx(2 * 1.5 + 3.25 + 2 * 1.5), 1, 3)
    assert got[(day1, "Spain")] == (pytest.approx(5 * 1.5 * 2 + 1 + 1), 3, 4)
    assert got[((T0 + dt.timedelta(days=3)).date(), "Spain")] == (pytest.approx(4.5), 1, 1)
    assert ((T0 + dt.timedelta(days=2)).date(), "France") in got


def test_experiment_counts_count_each_observation_once(spark, out_dir):
    t = dt.datetime(2024, 1, 1)
    # Made-up observations; obs 2 is delivered twice, in different files.
    files = [
        [(1, "e1", "A", "web", 11, 1.0, 1, t), (2, "e1", "B", "web", 12, None, 0, t), (3, "e2", "A", "app", 13, 2.0, 1, t)],
        [(2, "e1", "B", "web", 12, None, 0, t), (4, "e1", "B", "app", 14, 3.0, 1, t), (5, "e2", None, "app", 15, 1.0, 1, t)],
        [(6, "e2", "A", "web", 16, 4.0, 0, t)],
    ]
    out = out_dir + "/arms"
    _run_in_two_stops(spark, out_dir, files, AB_OBSERVATIONS, lambda src: jobs.start_experiment_counts(spark, src, out))
    got = {(r["experiment"], r["variant"]): tuple(r)[2:] for r in jobs.experiment_counts_table(spark, out).collect()}
    assert got == {("e1", "A"): (1, 1, 1, 1.0, 1.0), ("e1", "B"): (2, 1, 1, 3.0, 3.0), ("e2", "A"): (2, 1, 2, 6.0, 3.0)}


def test_a_merge_that_stops_halfway_changes_nothing(spark, out_dir, monkeypatch):
    rows = lambda *r: spark.createDataFrame(r, "part string, k long, v long")
    table = MergedTable(spark, out_dir + "/merged", "part")
    assert table.read(rows((" ", 1, 1)).schema).count() == 0
    table.upsert(rows(("a/b c", 1, 1), ("a/b c", 2, 1), ("z", 1, 1), (None, None, 1)), ["k"])
    with monkeypatch.context() as stopped:
        stopped.setattr(MergedTable, "_switch", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.upsert(rows(("a/b c", 1, 2), ("z", 5, 2)), ["k"])
    again = MergedTable(spark, out_dir + "/merged", "part")                # as after a restart
    assert _rows(again.read()) == _rows(rows(("a/b c", 1, 1), ("a/b c", 2, 1), ("z", 1, 1), (None, None, 1)).select("k", "v", "part"))
    for v in range(2, 6):
        again.upsert(rows(("a/b c", 1, v), ("z", 5, v), (None, None, v)), ["k"])
    assert _rows(again.read()) == _rows(rows(("a/b c", 1, 5), ("a/b c", 2, 1), ("z", 1, 1), ("z", 5, 5), (None, None, 5)).select("k", "v", "part"))
