"""A small raw warehouse with one row for each rule, built in the tests.

All names, keys and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from strata.schemas import RAW_BY_NAME


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


def d(s: str | None):
    return None if s is None else dt.date.fromisoformat(s)


CUSTOMERS = [
    (1, "CU001", "Old", "Name", "M", "M", ts("2024-01-01")),
    (1, "CU001", " Ada", "Lane ", "s", " f", ts("2024-03-01")),
    (2, "CU002", "Bo", "Reed", "M", None, ts("2024-01-02")),
    (3, "CU003", "Cy", "Moss", "X", None, ts("2024-01-03")),
    (4, "CU004", "Di", "Park", None, "M", None),
    (None, "CU999", "No", "Key", "S", "F", ts("2024-01-04")),
]
PRODUCTS = [
    (10, "AC-HE-HL-U509", "Helmet", 12, "S ", ts("2011-07-01"), ts("2007-12-28")),
    (11, "AC-HE-HL-U509", "Helmet", 14, "S", ts("2012-07-01"), None),
    (12, "AC-HE-HL-U509-R", " Red helmet", None, "r", ts("2011-07-01"), ts("2012-01-01")),
    (13, "ZZ-ZZ-BK-1", "Bike", -5, None, ts("2013-07-01"), None),
]
SALES = [
    ("SO1", "HL-U509", 1, "20130101", "20130108", "20130113", 100, 2, 50),
    ("SO1", "HL-U509-R", 1, "20130101", "20130108", "20130113", None, 1, 30),
    ("SO2", "HL-U509", 2, "0", "20130208", "20130213", 90, 2, -50),
    ("SO3", "BK-1", 3, "5489", "20130308", "20130313", 7, 2, None),
    ("SO4", "NOPE", 4, "20130410", "20130408", "20600101", 20, 1, 20),
    ("SO5", "HL-U509", 99, "20130501", "20130508", "0", 50, 1, 50),
]
DEMOGRAPHICS = [
    ("NASCU001", d("1980-05-01"), "Male"),
    ("CU002", d("2999-01-01"), " female"),
    ("NASCU004", d("1910-01-01"), None),
    ("NASCU777", d("1990-01-01"), "M"),
]
LOCATIONS = [("CU-001", "DE"), ("CU-002", " USA"), ("CU-004", " "), ("CU-777", "France ")]
CATEGORIES = [("AC_HE", "Accessories", "Helmets", "Yes"), ("BI_RB", "Bikes", " Road", "No")]

ROWS = {
    "crm_cust_info": CUSTOMERS,
    "crm_prd_info": PRODUCTS,
    "crm_sales_details": SALES,
    "erp_cust_az12": DEMOGRAPHICS,
    "erp_loc_a101": LOCATIONS,
    "erp_px_cat_g1v2": CATEGORIES,
}

AS_OF = "2025-01-01"


def raw_tables(spark) -> dict:
    return {name: spark.createDataFrame(rows, RAW_BY_NAME[name].schema) for name, rows in ROWS.items()}


def write_raw_folder(spark, folder: str) -> str:
    """Write the tables as a folder of Parquet files, the form reports read."""
    for name, df in raw_tables(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
