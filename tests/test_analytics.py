"""Sales analytics against plain Python over small tables made up for the tests, with ties, NULLs and repeated rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from strata.plans import analytics, gold
from strata.plans import queries as q
from strata.schemas import CRM_CUST_INFO

SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_sales int, sls_quantity int, source_file string"
PRODUCTS = "prd_id long, cat_id string, prd_key string, prd_cost int, prd_start_dt date, prd_end_dt date"


def known(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


@pytest.fixture(scope="module")
def sales():
    rng = random.Random(4)
    day = lambda: rng.choice([None, dt.date(2010, 1, 1), dt.date(2013, 1, 1) + dt.timedelta(rng.randrange(600))])
    rows = [
        (rng.choice([None, *(f"SO{i}" for i in range(60))]), rng.choice([None, "", "a-1", "A-1 ", "B-2", "C-3", "D-4"]), rng.choice([None, -1, *range(12)]), day(),
         rng.choice([None, 0, 10, 25]), rng.choice([None, 1, 2]), rng.choice(["x/a/sales_details.csv", "y/sales_details.csv", "sales_details.csv"]))
        for _ in range(400)
    ]
    return rows + rows[:40]


def test_sales_margin(spark, sales):
    rng = random.Random(5)
    start = lambda: rng.choice([None, dt.date(2009, 1, 1), dt.date(2013, 1, 1) + dt.timedelta(rng.randrange(500))])
    products = [(rng.choice([None, i]), rng.choice(["P", "Q", None]), rng.choice(["A-1", "b-2 ", "C-3"]), rng.randrange(9), start(), start()) for i in range(25)]
    groups = defaultdict(list)
    low = lambda v: (v is not None, v)
    for _, key, _, day, amount, quantity, _ in sales:
        fits = [p for p in products if key and day and p[4] and p[2].rstrip(" ").upper() == key.rstrip(" ").upper() and p[4] <= day and (p[5] is None or p[5] >= day)]
        best = max(fits, key=lambda p: (p[4], low(p[0]), low(p[1]), p[3]), default=None)
        cost = quantity * best[3] if best and quantity is not None else None
        groups[day and day.year, best and best[1]].append((amount, cost, amount - cost if amount is not None and cost is not None else None))
    expected = {(*k, len(v), *map(known, zip(*v, strict=True))) for k, v in groups.items()}
    found = analytics.sales_margin(spark.createDataFrame(sales, SALES), spark.createDataFrame(products, PRODUCTS)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_customer_rfm(spark, sales):
    lines = defaultdict(list)
    for order, _, customer, day, amount, _, _ in sales:
        if day and customer in range(10):
            lines[customer].append((day, order, amount))
    values = {k: (max(x[0] for x in v), len({x[1] for x in v} - {None}), known(x[2] for x in v) or 0) for k, v in lines.items()}
    score = lambda k, i: 1 + 5 * sum(v[i] < values[k][i] for v in values.values()) // len(values)
    expected = {(k, *v, *(score(k, i) for i in range(3))) for k, v in values.items()}
    customers = spark.createDataFrame([(i,) for i in range(10)] + [(77,)], "cst_id long")
    assert {tuple(r) for r in analytics.customer_rfm(spark.createDataFrame(sales, SALES), customers).collect()} == expected
    assert analytics.customer_rfm(spark.createDataFrame([], SALES), customers).collect() == []


def test_customers_are_looked_up_after_their_lines_are_summed(spark, sales):
    customers = spark.createDataFrame([(i,) for i in range(10)], "cst_id long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with very many customers
    try:
        plan = analytics.known_buyers(spark.createDataFrame(sales, SALES), customers)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Join ") == 1 and plan.index("Join ") < plan.index("Aggregate ")


def test_product_affinity(spark, sales):
    baskets = defaultdict(set)
    for order, key, *_ in sales:
        if order is not None and key and key.strip(" "):
            baskets[order].add(key.rstrip(" ").upper())
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a < b)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in analytics.product_affinity(spark.createDataFrame(sales, SALES)).collect()}
    assert found == {(a, b): (n, single[a], single[b], pytest.approx(n * len(baskets) / (single[a] * single[b]))) for (a, b), n in pairs.items()}


def test_late_delivery_profile(spark, sales):
    groups = defaultdict(list)
    for _, _, _, day, amount, _, file in sales:
        groups[file.split("/")[0] if "/" in file else ""].append((day, amount))
    groups["empty"] = [(None, None)]
    expected = {}
    for name, rows in groups.items():
        days = sorted(d for d, _ in rows if d)
        median = days[(len(days) + 1) // 2 - 1] if days else None
        late = [a for d, a in rows if d and (median - d).days > 730]
        total = known(a for _, a in rows) or 0
        expected[name] = (median, len(rows), len(late), total, known(late) or 0, (known(late) or 0) / total if total else None)
    frame = spark.createDataFrame([*sales, (None, None, None, None, None, None, "empty/sales_details.csv")], SALES)
    assert {r["delivery"]: tuple(r)[1:] for r in analytics.late_delivery_profile(frame).collect()} == expected


def test_customer_history(spark):
    at = dt.datetime
    rows = [
        (1, "K1", "Ann ", "Lee", "S", "F", at(2020, 1, 1, 8)), (1, "K1", "Anna", "Lee", "S", "F", at(2020, 1, 1, 9)),  # the later one of a day counts
        (1, "K1", " Anna", "Lee", "s ", "f", at(2020, 2, 1)),  # no change once cleansed
        (1, "K1", "Anna", "Lee", "M", "F", at(2020, 3, 1)), (1, "K1", "Anna", "Lee", "M", "F", at(2020, 3, 1)), (1, "K1", "Old", "Lee", "M", "F", None),
        (2, None, None, None, None, None, None), (2, "K2", None, None, None, None, None), (None, "K3", "No", "Id", "S", "F", at(2020, 1, 1)),
        (4, "K4", "Bo", None, "S", "M", at(2020, 1, 1)), (4, "K4", "Bo", "X", "S", "M", at(2020, 1, 2)), (4, "K4", "Bo", None, "S", "M", at(2020, 1, 3)),
    ]
    found = sorted(map(tuple, analytics.customer_history(spark.createDataFrame(rows, CRM_CUST_INFO.schema)).collect()), key=str)
    d = dt.date
    assert found == [
        (1, "K1", "Anna", "Lee", "Married", "Female", d(2020, 3, 1), None),
        (1, "K1", "Anna", "Lee", "Single", "Female", d(2020, 1, 1), d(2020, 2, 29)),
        (2, None, None, None, "n/a", "n/a", None, None),
        (4, "K4", "Bo", "X", "Single", "Male", d(2020, 1, 2), d(2020, 1, 2)),
        (4, "K4", "Bo", None, "Single", "Male", d(2020, 1, 1), d(2020, 1, 1)),
        (4, "K4", "Bo", None, "Single", "Male", d(2020, 1, 3), None),
    ]


def test_history_ends_with_the_cleansed_customers(spark, data_dir):
    columns = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    last = q.customer_history(spark, f"{data_dir}/odd").where("valid_to is null").select(columns)
    now = q.silver_customers(spark, f"{data_dir}/odd").select(columns)
    assert last.count() == now.count() and last.exceptAll(now).count() == 0


def test_reconciliation_equals_the_star(spark, data_dir):
    """The star itself, summed per order, is the measure."""
    w = q.Layers(spark, f"{data_dir}/odd")
    star = gold.sales_star(w.fact_sales, w.dim_customers, w.dim_products)
    sums = {}
    for df, amount in ((w.raw("crm_sales_details").withColumnRenamed("sls_ord_num", "order_number"), "sls_sales"), (w.sales.withColumnRenamed("sls_ord_num", "order_number"), "sls_sales"), (star, "sales_amount")):
        for r in df.groupBy("order_number").agg({"*": "count", amount: "sum"}).collect():
            sums.setdefault(r[0], []).append((r["count(1)"], r[f"sum({amount})"]))
    expected = {(k, a[0], s[0], a[1], b[1], s[1]) for k, (a, b, s) in sums.items() if a != s}
    found = q.sales_reconciliation(spark, f"{data_dir}/odd").collect()
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected
