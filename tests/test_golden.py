"""The whole warehouse on a small hand-made example with known results."""

from __future__ import annotations

import datetime as dt

import pytest

import golden
from strata.plans import queries as q


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    from strata.config import new_run_folder

    return golden.write_raw_folder(spark, new_run_folder(spark, "golden"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_dim_customers(spark, folder):
    got = rows(q.dim_customers(spark, folder, golden.AS_OF))
    assert got == [
        (1, 1, "CU001", "Ada", "Lane", "Germany", "Single", "Female", dt.date(1980, 5, 1), dt.datetime(2024, 3, 1)),
        (2, 2, "CU002", "Bo", "Reed", "United States", "Married", "Female", None, dt.datetime(2024, 1, 2)),
        (3, 3, "CU003", "Cy", "Moss", None, "n/a", "n/a", None, dt.datetime(2024, 1, 3)),
        (4, 4, "CU004", "Di", "Park", "n/a", "n/a", "Male", dt.date(1910, 1, 1), None),
    ]


def test_dim_products(spark, folder):
    got = rows(q.dim_products(spark, folder))
    assert got == [
        (1, 12, "HL-U509-R", " Red helmet", "AC_HE", "Accessories", "Helmets", "Yes", 0, "Road", dt.date(2011, 7, 1)),
        (2, 11, "HL-U509", "Helmet", "AC_HE", "Accessories", "Helmets", "Yes", 14, "Other Sales", dt.date(2012, 7, 1)),
        (3, 13, "BK-1", "Bike", "ZZ_ZZ", None, None, None, -5, "n/a", dt.date(2013, 7, 1)),
    ]


def test_fact_sales(spark, folder):
    D = dt.date
    got = rows(q.fact_sales(spark, folder, golden.AS_OF))
    assert got == sorted(
        [
            ("SO1", 2, 1, D(2013, 1, 1), D(2013, 1, 8), D(2013, 1, 13), 100, 2, 50),
            ("SO1", 1, 1, D(2013, 1, 1), D(2013, 1, 8), D(2013, 1, 13), 30, 1, 30),
            ("SO2", 2, 2, None, D(2013, 2, 8), D(2013, 2, 13), 100, 2, 45),
            ("SO3", 3, 3, None, D(2013, 3, 8), D(2013, 3, 13), 7, 2, 3),
            ("SO4", None, 4, D(2013, 4, 10), D(2013, 4, 8), D(2060, 1, 1), 20, 1, 20),
            ("SO5", 2, None, D(2013, 5, 1), D(2013, 5, 8), None, 50, 1, 50),
        ],
        key=lambda t: tuple((v is None, str(v)) for v in t),
    )


def test_old_version_ends_before_next(spark, folder):
    ends = {r.prd_id: r.prd_end_dt for r in q.silver_products(spark, folder).collect()}
    assert ends[10] == dt.date(2012, 6, 30) and ends[11] is None


def test_cube_totals(spark, folder):
    assert tuple(q.cube_totals(spark, folder, golden.AS_OF).first()) == (307, 9, 198)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("bronze_customer_key_check", [(1, 2), (None, 1)]),
        ("product_cost_check", [(13, "BK-1", -5)]),
        ("birthdate_range_check", [(dt.date(1910, 1, 1),), (dt.date(2999, 1, 1),)]),
    ],
)
def test_checks(spark, folder, name, expected):
    assert rows(getattr(q, name)(spark, folder)) == sorted(expected, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_order_numbers_of_checks(spark, folder):
    def orders(name):
        return sorted(r[0] for r in getattr(q, name)(spark, folder).collect())

    assert orders("sales_date_order_check") == ["SO3", "SO4", "SO5"]
    assert orders("orphan_product_sales") == ["SO4"]
    assert orders("orphan_customer_sales") == ["SO5"]
    assert orders("fact_missing_product_check") == ["SO4"]
    assert sorted(r.due_date or "" for r in q.sales_due_date_check(spark, folder).collect()) == ["", "20600101"]
    assert [r.cid for r in q.unmatched_demographics(spark, folder).collect()] == ["CU777"]
    assert [r.cid for r in q.unmatched_locations(spark, folder).collect()] == ["CU777"]


def test_relationships(spark, folder):
    got = rows(q.cube_relationship_check(spark, folder, golden.AS_OF))
    assert got == [("customer", None, 1), ("product", None, 1)]
    for name in ("product_validity_silver", "customer_fanout_check", "product_fanout_check", "dimension_key_check"):
        assert getattr(q, name)(spark, folder).count() == 0, name


def test_sales_by_order_year(spark, folder):
    """Order SO1 has two lines; SO2 and SO3 have no valid order date; SO5 names no customer."""
    got = rows(q.sales_by_order_year(spark, folder, golden.AS_OF))
    assert (2013, "Germany", 130, 3, 80) in got
    assert (2013, None, 50, 1, 50) in got
    assert {r[0] for r in got} == {None, 2013}
    assert sum(r[3] for r in got) == sum(line[7] for line in golden.SALES)
