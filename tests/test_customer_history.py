"""Returns, cohorts and follow-up products, against plain Python that walks through every line."""

from collections import defaultdict, deque

import pandas as pd
import pytest

from kestrel.plans import cohorts, returns
from kestrel.plans.lifetime import totals_lines
from kestrel.plans.retail import valid_sales
from kestrel.sources.tables import read_table


def _matched_by_hand(lines):
    lines = lines.dropna(subset=["customer_id"])
    sums = lines.groupby(["customer_id", "stock_code", "invoice", "invoice_date"])["quantity"].sum().reset_index()
    sums["back"] = sums["invoice"].str.contains("C")
    rows = []
    for (customer, code), events in sums.groupby(["customer_id", "stock_code"]):
        waiting = deque()
        for e in events.sort_values(["invoice_date", "back", "invoice"]).itertuples():
            if not e.back and e.quantity > 0:
                waiting.append([e.invoice, e.invoice_date, e.quantity])
            left = -e.quantity if e.back else 0
            while left > 0 and waiting:
                units = min(left, waiting[0][2])
                rows.append((customer, code, e.invoice, e.invoice_date, waiting[0][0], waiting[0][1], units))
                left, waiting[0][2] = left - units, waiting[0][2] - units
                if not waiting[0][2]:
                    waiting.popleft()
            if left > 0:
                rows.append((customer, code, e.invoice, e.invoice_date, None, None, left))
    return rows


def _sorted(rows):
    return sorted((tuple(None if pd.isna(x) else x for x in r) for r in rows), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_returned_units_cancel_the_oldest_purchases(spark, data_root, folder):
    lines = read_table(spark, f"{data_root}/{folder}", "invoice_lines")
    got = returns.match_returns(lines).toPandas()
    assert len(got) and _sorted(got.itertuples(index=False)) == _sorted(_matched_by_hand(lines.toPandas()))


def test_returns_of_dense_histories(spark):
    # Made-up lines: few units and many ties, so that queues often run empty.
    lines = spark.range(3000).selectExpr(
        "id % 40 AS customer_id", "'x' AS stock_code", "concat(if(hash(id) % 2 = 0, 'C', ''), hash(id, 1) % 50) AS invoice",
        "timestamp_ntz '2023-01-01 00:00:00' + make_interval(0, 0, 0, int(pmod(hash(id, 2), 25))) AS invoice_date",
        "if(hash(id) % 2 = 0, -1, 1) * pmod(hash(id, 3), 4) AS quantity").withColumnRenamed("id", "line")
    got = returns.match_returns(lines).toPandas()
    assert got["purchase_invoice"].isna().any() and _sorted(got.itertuples(index=False)) == _sorted(_matched_by_hand(lines.toPandas()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohorts_keep_every_month(spark, data_root, folder):
    lines = read_table(spark, f"{data_root}/{folder}", "invoice_lines")
    sales = totals_lines(lines).toPandas()
    sales["month"] = sales["invoice_date"].dt.to_period("M")
    sales["cohort"] = sales.groupby("customer_id")["month"].transform("min")
    sales["amount"] = sales["quantity"] * sales["price"]
    want = {}
    for cohort, own in sales.groupby("cohort"):
        size = own["customer_id"].nunique()
        for i, month in enumerate(pd.period_range(cohort, sales["month"].max(), freq="M")):
            here = own[own["month"] == month]
            want[cohort.start_time.date(), i] = (size, here["customer_id"].nunique(), here["customer_id"].nunique() / size,
                                                 pytest.approx(here["amount"].sum()))
    got = {(r.cohort, r.months_since): tuple(r)[2:] for r in cohorts.retention_by_cohort(lines).collect()}
    assert want and got == want


@pytest.mark.parametrize("folder,min_support", [("sf0.001", 0.05), ("odd", 0.02)])
def test_products_bought_in_a_later_order(spark, data_root, folder, min_support):
    lines = valid_sales(read_table(spark, f"{data_root}/{folder}", "invoice_lines"))
    rows = lines.select("customer_id", "stock_code", "invoice_date").toPandas()
    n, followed, holders = rows["customer_id"].nunique(), defaultdict(set), rows.groupby("stock_code")["customer_id"].nunique()
    for customer, own in rows.groupby("customer_id"):
        times = {c: set(t) for c, t in own.groupby("stock_code")["invoice_date"]}
        for a in times:
            for b in times:
                if min(times[a]) < max(times[b]):
                    followed[a, b].add(customer)
    want = {(a, b): (len(c), len(c) / n, len(c) / holders[a], pytest.approx(len(c) / holders[a] / (holders[b] / n)))
            for (a, b), c in followed.items() if len(c) / n >= min_support}
    got = {(r.first_code, r.next_code): tuple(r)[2:] for r in cohorts.products_bought_later(lines, min_support).collect()}
    assert want and got == want
