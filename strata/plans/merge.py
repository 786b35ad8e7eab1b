"""Merging deliveries into the cleansed warehouse, at the cost of what they bring and touch.

Raw rows are kept, partitioned by delivery.  Sales, demographics, locations and categories are cleansed row
by row, so a delivery only adds its own partition.  A customer's latest record and a product
version's end depend on other rows; these are cleansed anew from all raw rows of the customers and products that
the delivery touches, and the rest is carried over.

Every step either overwrites the delivery's own partition or saves a new table, and the delivery's files
are recorded last.  So a restart after a stop ends in the same tables, whatever had been done.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import derive_category_id, derive_product_number
from strata.plans import silver
from strata.schemas import CLEANSED_COLUMNS, RAW_BY_NAME, RAW_TABLES
from strata.sources import extract
from strata.sources.warehouse import Warehouse

RAW, CLEANSED, QUARANTINE = "raw", "cleansed", "quarantine"
INITIAL = "initial"
MERGE_REPORT = "table_name string, rows_before bigint, rows_added bigint, rows_removed bigint, rows_after bigint"
# Tables whose rows depend on others of the same key: the key's columns once cleansed, and how each comes from which raw column.
TOGETHER: dict[str, dict[str, tuple[str, Callable[[Column], Column]]]] = {
    "crm_cust_info": {"cst_id": ("cst_id", lambda c: c)},
    "crm_prd_info": {"cat_id": ("prd_key", derive_category_id), "prd_key": ("prd_key", derive_product_number)},
}
REJECTS = "table_name string, source_file string, line_no bigint, line string, reason string"
FILES = "source_file string, lines bigint, content decimal(38,0)"


def _put(warehouse: Warehouse, layer: str, table: str, rows: DataFrame, delivery: str) -> None:
    """Make ``rows`` the table's partition of ``delivery``, whatever an earlier attempt left there."""
    name = warehouse.name(layer, table)
    if warehouse.exists(layer, table):
        columns = [c for c in warehouse.spark.table(name).columns if c != "delivery"]
        warehouse.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (delivery = '{delivery}') SELECT * FROM {{rows}}", rows=rows.select(columns))
    else:
        rows.withColumn("delivery", F.lit(delivery)).write.partitionBy("delivery").saveAsTable(name)


def _matching(rows: DataFrame, keys: dict[str, Column], touched: DataFrame, how: str) -> DataFrame:
    """Rows whose ``keys`` are (``left_semi``) or are not (``left_anti``) among ``touched``, NULL equal to NULL."""
    names = [f"__{k}" for k in keys]
    marked, condition = rows.withColumns(dict(zip(names, keys.values(), strict=True))), F.lit(True)
    for name, key in zip(names, keys, strict=True):
        condition = condition & marked[name].eqNullSafe(touched[key])
    return marked.join(touched, condition, how).drop(*names)


def open_warehouse(warehouse: Warehouse, raw: dict[str, DataFrame], as_of: dt.datetime | str | None = None) -> None:
    """Set up the tables that deliveries are merged into, from the raw tables loaded so far."""
    for name, rows in raw.items():
        _put(warehouse, RAW, name, rows, INITIAL)
    for name, rows in silver.cleanse({n: _raw(warehouse, n) for n in raw}, as_of).items():
        if name in TOGETHER:
            warehouse.write(CLEANSED, name, rows)
        else:
            _put(warehouse, CLEANSED, name, rows, INITIAL)
    spark = warehouse.spark
    _put(warehouse, QUARANTINE, "merge_rejects", spark.createDataFrame([], REJECTS), INITIAL)
    _put(warehouse, QUARANTINE, "merged_files", spark.createDataFrame([], FILES), INITIAL)


def _raw(warehouse: Warehouse, table: str) -> DataFrame:
    return warehouse.read(RAW, table).select(RAW_BY_NAME[table].column_names)


def cleansed_table(warehouse: Warehouse, table: str) -> DataFrame:
    """A cleansed table as merged so far."""
    return warehouse.read(CLEANSED, table).select(CLEANSED_COLUMNS[table])


def _changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """How many copies of rows were added and removed, over all distinct rows."""
    both = before.withColumn("__n", F.lit(-1)).unionAll(after.withColumn("__n", F.lit(1)))
    net = both.groupBy(*before.columns).agg(F.sum("__n").alias("n"))
    found = net.agg(F.sum(F.greatest("n", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed")).first()
    return found.added or 0, found.removed or 0


def delivery_merge(spark: SparkSession, lines: DataFrame, warehouse: Warehouse, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Merge extract lines into the warehouse that ``open_warehouse`` set up.

    Files merged before, known by their path and content, are left out.  Afterwards every cleansed table
    holds what a full load of all deliveries would give, in whatever order they came.  Reports per table the rows
    before and after, and how many were added and removed.
    """
    file = extract.file_name(F.col("source_file"))
    own = lines.where(file.isin([t.file_name for t in RAW_TABLES]))
    content = F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).cast("decimal(38,0)")
    files = own.groupBy("source_file").agg(F.count("*").alias("lines"), content.alias("content"))
    merged = warehouse.read(QUARANTINE, "merged_files").select("source_file", "lines", "content")
    fresh = spark.table(warehouse.save(QUARANTINE, "new_files", files.join(merged, ["source_file", "lines", "content"], "left_anti")).name)
    # The same new files give the same name, so that a restart meets the partitions of the stopped attempt.
    name = fresh.agg(F.count("*").alias("n"), F.sum(F.xxhash64("source_file", "lines", "content").cast("decimal(38,0)")).alias("sum")).first()
    before = {t.name: _count_without(warehouse, t.name, f"{name.n}_{name.sum}") for t in RAW_TABLES}
    if not name.n:
        return spark.createDataFrame([(t, n, 0, 0, n) for t, n in before.items()], MERGE_REPORT)
    delivery = f"{name.n}_{name.sum}"

    parsed = extract.parse_all(own.join(fresh, "source_file", "left_semi"))
    parsed = spark.table(warehouse.save("staging", "delivery_lines", parsed, ["table_name"]).name)
    _put(warehouse, QUARANTINE, "merge_rejects", parsed.where("reason is not null").select("table_name", "source_file", "line_no", "line", "reason"), delivery)
    for spec in RAW_TABLES:
        _put(warehouse, RAW, spec.name, extract.typed_rows(parsed, spec), delivery)

    report = []
    new = {t.name: warehouse.read(RAW, t.name).where(F.col("delivery") == delivery).select(t.column_names) for t in RAW_TABLES}
    cleansed = silver.cleanse(new, as_of)
    for table, rows in cleansed.items():
        if table not in TOGETHER:
            _put(warehouse, CLEANSED, table, rows, delivery)
            added = warehouse.read(CLEANSED, table).where(F.col("delivery") == delivery).count()
            report.append((table, before[table], added, 0, before[table] + added))
            continue
        keys = {name: derive(F.col(column)) for name, (column, derive) in TOGETHER[table].items()}
        touched = new[table].select(*[k.alias(n) for n, k in keys.items()]).distinct()
        known = {n: F.col(n) for n in keys}
        old = cleansed_table(warehouse, table)
        again = silver.cleanse({**new, table: _matching(_raw(warehouse, table), keys, touched, "left_semi")}, as_of)[table]
        again = spark.table(warehouse.save("staging", f"touched_{table}", again).name)
        added, removed = _changes(_matching(old, known, touched, "left_semi"), again)
        after = warehouse.write(CLEANSED, table, _matching(old, known, touched, "left_anti").unionByName(again)).row_count
        report.append((table, before[table], added, removed, after))
    _put(warehouse, QUARANTINE, "merged_files", fresh, delivery)
    return spark.createDataFrame(report, MERGE_REPORT)


def _count_without(warehouse: Warehouse, table: str, delivery: str) -> int:
    """Rows of a cleansed table, without what a stopped attempt at ``delivery`` added."""
    rows = warehouse.read(CLEANSED, table)
    return (rows if table in TOGETHER else rows.where(F.col("delivery") != delivery)).count()
