"""Expected rows of reports and checks over the small hand-made warehouse, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

import golden
from strata.operators import sort_rows
from strata.plans import quality
from strata.plans import queries as q

D = dt.date


@pytest.fixture(scope="module")
def folder(spark):
    from strata.config import new_run_folder

    return golden.write_raw_folder(spark, new_run_folder(spark, "reports"))


def test_audit_counts_offenders(spark, folder):
    found = {tuple(r) for r in q.quality_audit(spark, folder).collect()}
    names = {"customer_name_whitespace": 1, "product_name_whitespace": 1, "category_whitespace": 1, "customer_fanout_check": 0, "dimension_key_check": 0}
    assert set(names.items()) <= found and len(found) == 21


def test_checks_find_repeated_matches(spark):
    customers = spark.createDataFrame([(1, "A"), (2, "B")], "cst_id long, cst_key string")
    demographics = spark.createDataFrame([("a ", None, "M"), ("A", None, "F"), ("B", None, "F")], "cid string, bdate date, gen string")
    locations = spark.createDataFrame([("A", "X"), ("a", "Y")], "cid string, cntry string")
    assert [tuple(r) for r in quality.customer_fanout_check(customers, demographics, locations).collect()] == [(1, 4)]
    products = spark.createDataFrame([("P", "C", None), ("Q", "D", None), ("P", "C", D(2020, 1, 1))], "prd_key string, cat_id string, prd_end_dt date")
    categories = spark.createDataFrame([("c", "1", "", ""), ("C", "2", "", ""), ("D", "3", "", "")], "id string, cat string, subcat string, maintenance string")
    assert [tuple(r) for r in quality.product_fanout_check(products, categories).collect()] == [("P", 2)]


def test_sort_puts_nulls_first(spark):
    rows = [("b", 1), (None, 2), ("a", 3), ("b", None)]
    assert [tuple(r) for r in sort_rows(spark.createDataFrame(rows, "a string, b int").repartition(3), ["a", "b"]).collect()] == [(None, 2), ("a", 3), ("b", None), ("b", 1)]
