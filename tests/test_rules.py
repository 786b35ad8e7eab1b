"""Edge cases of the column rules and of the NOT IN anti-join."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import functions as R
from strata.operators import not_in

REPAIR_CASES = [
    # sales, quantity, price -> sales, price
    ((100, 2, 50), (100, 50)),
    ((None, 2, 50), (100, 50)),
    ((0, 2, 50), (100, 50)),
    ((-100, 2, 50), (100, 50)),
    ((90, 2, 50), (100, 50)),
    ((100, 2, None), (100, 50)),
    ((100, 2, -50), (100, 50)),
    ((90, 2, -50), (100, 45)),
    ((100, 2, 0), (0, 50)),
    ((7, 2, None), (7, 3)),
    ((-7, 2, None), (None, -3)),
    ((100, 0, None), (100, None)),
    ((None, 2, None), (None, None)),
    ((None, 2, -50), (100, None)),
    ((100, None, 50), (100, 50)),
    ((100, 0, 50), (0, 50)),
]


def test_sales_and_price_repair(spark):
    df = spark.createDataFrame([c for c, _ in REPAIR_CASES], "s int, q int, p int")
    s, qty, p = F.col("s"), F.col("q"), F.col("p")
    got = [tuple(r) for r in df.select(R.repair_sales(s, qty, p), R.repair_price(s, qty, p)).collect()]
    assert got == [e for _, e in REPAIR_CASES]


@pytest.mark.parametrize(
    "fn, value, expected",
    [
        (R.decode_crm_gender, "Female", "n/a"),
        (R.decode_erp_gender, "Female", "Female"),
        (R.decode_erp_gender, " male ", "Male"),
        (R.decode_erp_gender, None, "n/a"),
        (R.decode_marital_status, " s", "Single"),
        (R.decode_marital_status, "", "n/a"),
        (R.decode_product_line, "r ", "Road"),
        (R.decode_product_line, "X", "n/a"),
        (R.normalize_country, "de", "Germany"),
        (R.normalize_country, " ", "n/a"),
        (R.normalize_country, None, "n/a"),
        (R.normalize_country, " France", "France"),
        (R.normalize_country, "usa", "United States"),
        (R.normalize_country, "\tDE", "\tDE"),
        (R.derive_category_id, "ABC", "ABC"),
        (R.derive_product_number, "ABC", ""),
        (R.derive_product_number, "AB-CD-X-1", "X-1"),
        (R.strip_key_separators, "CS-0-1", "CS01"),
    ],
)
def test_text_rules(spark, fn, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(fn(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize("value, expected", [("NASNAS1", "NAS1"), ("nas1", "1"), ("XNAS1", "XNAS1"), (None, None)])
def test_strip_prefix(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(R.strip_key_prefix(F.col("v"), "NAS")).first()[0] == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("20230228", dt.date(2023, 2, 28)),
        ("20230228 ", dt.date(2023, 2, 28)),
        ("0", None),
        ("00000000", None),
        ("2023022", None),
        (None, None),
        ("20230230", None),
        ("abc", None),
        ("+2023022", None),
    ],
)
def test_compact_dates(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(R.parse_compact_date(F.col("v"))).first()[0] == expected


def test_strict_compact_dates_raise_on_impossible_dates(spark):
    df = spark.createDataFrame([("20230230",)], "v string")
    with pytest.raises(Exception):
        df.select(R.parse_compact_date(F.col("v"), strict=True)).collect()
    ok = spark.createDataFrame([("0",), ("00000000",)], "v string")
    assert [r[0] for r in ok.select(R.parse_compact_date(F.col("v"), strict=True)).collect()] == [None, None]


def test_outer_spaces_and_lengths(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("a",), ("\ta",), (None,)], "v string")
    got = [tuple(r) for r in df.select(R.has_outer_spaces(F.col("v")), R.visible_length(F.col("v"))).collect()]
    assert got == [(True, 2), (True, 1), (False, 1), (False, 2), (False, None)]


@pytest.mark.parametrize(
    "parents, expected",
    [([1], [2]), ([1, None], []), ([], [1, 2, None])],
)
def test_not_in_follows_sql_null_rules(spark, parents, expected):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(p,) for p in parents], "k long")
    got = not_in(child, F.col("k"), parent, F.col("k")).collect()
    assert sorted((r.k for r in got), key=lambda v: (v is None, v or 0)) == expected


def test_plain_anti_join_keeps_null_children(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(1,), (None,)], "k long")
    got = not_in(child, F.col("k"), parent, F.col("k"), null_aware=False).collect()
    assert sorted((r.k for r in got), key=lambda v: (v is None, v or 0)) == [2, None]
