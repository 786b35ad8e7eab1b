"""Invariants of the numbering and of the cube."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import cube, number_rows
from strata.operators.cube import SalesCube
from strata.plans import gold
from strata.plans import queries as q
from strata.plans.gold import sales_star
from strata.plans.reports import cube_from_sales


@pytest.mark.parametrize("n, parts", [(0, 4), (1, 4), (500, 7), (5000, 16)])
def test_number_rows_equals_global_row_number(spark, n, parts):
    rnd = random.Random(n)
    data = [(rnd.choice([None, rnd.randint(0, n // 3 + 1)]), rnd.choice([None, "a", "b", "ab"])) for _ in range(n)]
    df = spark.createDataFrame(data, "a long, b string")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    numbered = number_rows(df, order, "k", num_partitions=parts)
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert sorted(map(tuple, numbered.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def _sums(df, by):
    out = df.groupBy(*by).agg(*[F.sum(m).alias(m) for m in ("sales_amount", "quantity", "price")])
    return sorted(map(tuple, out.collect()), key=str)


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return q.Layers(spark, f"{data_dir}/odd")


@pytest.mark.parametrize(
    "by",
    [["country"], ["category", "gender"], ["customer_id"], ["product_key", "customer_id"], ["product_line"], []],
)
def test_cube_equals_summing_the_star(layers, by):
    """The cube sums customers after pre-aggregation; the result must equal
    summing the star row by row, repeated customer keys included."""
    star = sales_star(layers.fact_sales, layers.dim_customers, layers.dim_products)
    assert _sums(layers.cube.measures(by), by) == _sums(star, by)


def test_key_grain_gets_more_tasks_with_more_lines(spark, monkeypatch):
    monkeypatch.setattr(cube, "LINES_PER_TASK", 100)
    facts = spark.range(1000).selectExpr("id % 7 product_key", "id customer_id", "1 sales_amount", "1 quantity", "1 price")
    grain = SalesCube(facts, None, None).key_grain()
    sizes = [r["count"] for r in grain.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and sum(sizes) == 1000 and max(sizes) < 200


def test_key_grain_and_totals_match_the_fact(layers):
    fact = layers.fact_sales
    assert _sums(layers.cube.key_grain(), ["product_key", "customer_id"]) == _sums(fact, ["product_key", "customer_id"])
    assert sorted(map(tuple, layers.cube.totals().collect())) == _sums(fact, [])


def test_grouping_sets_add_up(layers):
    rolled = layers.cube.measures(["country", "category"], grouping_sets=[["country", "category"], ["country"], []])
    total = rolled.where("country_total and category_total").select("sales_amount").first()[0]
    by_country = rolled.where("not country_total and category_total").agg(F.sum("sales_amount")).first()[0]
    by_both = rolled.where("not country_total and not category_total").agg(F.sum("sales_amount")).first()[0]
    assert total == by_country == by_both


def test_slice_keeps_only_members(layers):
    sliced = layers.cube.measures(["country"], members={"country": ["Germany", None]})
    assert {r.country for r in sliced.collect()} <= {"Germany", None}


def test_cube_needs_no_python(layers):
    plan = layers.cube.measures(["country", "category"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_flagship_scan_reads_only_needed_columns(spark, data_dir):
    df = q.sales_by_country_category(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    sales_scan = [line for line in plan.splitlines() if "crm_sales_details" in line]
    assert sales_scan and all("sls_ord_num" not in line and "sls_due_dt" not in line for line in sales_scan)


def test_star_of_sales_equals_star_of_facts(spark, layers):
    one = gold.star_of_sales(layers.sales, layers.dim_customers, layers.dim_products)
    two = sales_star(layers.fact_sales, layers.dim_customers, layers.dim_products)
    assert one.columns == two.columns and one.count() == two.count()
    hashed = F.sum(F.xxhash64(*one.columns).cast("decimal(38,0)"))
    assert one.agg(hashed).first() == two.agg(hashed).first()


def test_subtotals_scan_sales_once_and_an_empty_cube_has_its_total(spark, layers):
    cube = layers.cube
    sets = [["country", "category"], ["country"], []]
    plan = cube.measures(["country", "category"], grouping_sets=sets)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sls_prd_key") > 0 and plan.count("Relation [sls_ord_num") == 1
    none = SalesCube(cube.facts.where("false"), cube.dim_customers, cube.dim_products, cube.customers_resolved)
    found = none.measures(["country", "category"], grouping_sets=sets).collect()
    assert [tuple(r) for r in found] == [(None, None, True, True, None, None, None)]
    assert none.measures(["country"], grouping_sets=[["country"]]).collect() == []


def test_left_lookup_spreads_frequent_keys(spark):
    from strata.operators.broadcast import left_lookup

    # Made-up lines: one customer holds nearly all of them; others are missing from the table, repeated there or NULL.
    keys = [1] * 800 + [2, 3, 3, 4, None] + [None] * 200
    lines = spark.createDataFrame(list(enumerate(keys)), "line long, customer long")
    table = spark.createDataFrame([(1, "a"), (3, "b"), (3, "c"), (None, "d"), (9, "e")], "id long, name string")
    expected = [(i, k, n) for i, k in enumerate(keys) for n in {1: "a", 3: "bc"}.get(k, [None])]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    assert sorted(map(tuple, left_lookup(lines, "customer", table, "id").select("line", "customer", "name").collect()), key=str) == sorted(expected, key=str)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = left_lookup(lines, "customer", table, "id")
        assert sorted(map(tuple, found.select("line", "customer", "name").collect()), key=str) == sorted(expected, key=str)
        largest = found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert largest < 500  # a task for each key would get 800
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.fixture()
def small_cube(spark):
    """A cube whose customer 7 has two rows."""
    facts = spark.createDataFrame([(1, 7, 10, 1, 10), (1, 8, 5, 1, 5), (1, 8, 6, 2, 3), (2, None, 4, 1, 4)], "product_key long, customer_id long, sales_amount int, quantity int, price int")
    customers = spark.createDataFrame([(7,), (7,), (8,)], "customer_id long")
    return SalesCube(facts, customers, spark.createDataFrame([(1, "Bikes"), (2, None)], "product_key long, category string"))


def test_product_attributes_need_no_sums_per_customer(spark, small_cube):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    per_customer = []
    for size in (limit, "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
        try:
            sums = small_cube.measures(["category"])
            assert {tuple(r) for r in sums.collect()} == {("Bikes", 31, 5, 28), (None, 4, 1, 4)}
            per_customer.append("Aggregate [__customer_ref" in sums._jdf.queryExecution().optimizedPlan().toString())
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert per_customer == [False, True]


def test_finest_grain_is_summed_after_lines_are_dealt_out(small_cube):
    grain = small_cube.key_grain()
    assert {tuple(r) for r in grain.collect()} == {(1, 7, 10, 1, 10), (1, 8, 11, 3, 8), (2, None, 4, 1, 4)}
    plan = grain._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate ") < plan.index("RepartitionByExpression ")
