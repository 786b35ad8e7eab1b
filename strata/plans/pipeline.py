"""Load jobs: raw extracts to raw tables, raw to cleansed, cleansed to the
published star, the stored cube, and the whole refresh.

Every job saves new tables in the catalog and turns the views that readers use to
them after its checks pass.  A stopped or failed job therefore never shows a partial
or doubled load; tables loaded earlier stay as they are.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import as_of_column, as_of_value
from strata.functions import visible_length
from strata.operators.broadcast import counted_rows, dealt_out
from strata.operators.cube import SalesCube
from strata.plans import gold, quality, silver
from strata.schemas import CLEANSED_COLUMNS, CLEANSED_TEXT_LIMITS, DEFAULT_TEXT_LIMIT, MEASURES, RAW_TABLES
from strata.sources import delivery, extract
from strata.sources.warehouse import Warehouse

RAW, CLEANSED, PUBLISHED, CUBE, QUARANTINE, STAGING, RUNS = "raw", "cleansed", "published", "cube", "quarantine", "staging", "runs"
PUBLISHED_OBJECTS = ("dim_customers", "dim_products", "fact_sales")
CUBE_TABLE = "sales_cube"
RAW_NAMES = tuple(t.name for t in RAW_TABLES)


class LoadError(RuntimeError):
    """A load stopped; ``report`` holds what had been loaded or found."""

    def __init__(self, message: str, report: list[tuple] | None = None):
        super().__init__(message)
        self.report = report or []


def _report(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small job report (one row per table) as a DataFrame."""
    return spark.createDataFrame(list(rows), schema)


# -- raw layer ----------------------------------------------------------------

BRONZE_REPORT = "table_name string, lines_read bigint, rows_loaded bigint, rows_rejected bigint"


class Durations(list):
    """Rows of (layer, table, rows written, whole seconds), added as loads go on, so that they outlast a failed load."""

    def add(self, layer: str, table: str | None, rows: int, since: float) -> None:
        self.append((layer, table, rows, int(time.monotonic() - since)))


def bronze_load(
    spark: SparkSession, lines: DataFrame, warehouse: Warehouse, max_errors: int | None = 10, durations: Durations | None = None
) -> DataFrame:
    """Load the six raw tables from extract lines.

    The input is read once: every line is validated under its table's rules
    and the split lines are staged partitioned by target table.  Rejected
    lines go to the quarantine.  The tables are then written in order from
    their own partitions; a file with more than ``max_errors`` rejects (None:
    no limit) stops the run before its table is replaced, and the tables
    before it stay loaded.  Returns lines read, rows loaded
    and rows rejected per table.
    """
    began = time.monotonic()
    durations = Durations() if durations is None else durations
    parsed = spark.table(warehouse.save(STAGING, "extract_lines", extract.parse_all(lines), ["table_name"]).name)
    rejects = parsed.where(F.col("reason").isNotNull()).select("table_name", "source_file", "line_no", "line", "reason")
    warehouse.write(QUARANTINE, "extract_rejects", rejects)
    per_file = warehouse.read(QUARANTINE, "extract_rejects").groupBy("table_name", "source_file").count()
    per_table = per_file.groupBy("table_name").agg(F.sum("count").alias("rows"), F.max(F.struct("count", "source_file")).alias("worst"))
    rejected = {r.table_name: r for r in per_table.collect()}

    report = []
    for spec in RAW_TABLES:
        since = time.monotonic()
        bad = rejected.get(spec.name)
        if max_errors is not None and bad and bad.worst["count"] > max_errors:
            raise LoadError(f"{bad.worst.source_file}: {bad.worst['count']} rejected lines exceed {max_errors}; {spec.name} left unchanged", report)
        rows = warehouse.write(RAW, spec.name, extract.typed_rows(parsed, spec)).row_count  # shown at once, so that a later stop leaves it loaded
        count = bad.rows if bad else 0
        report.append((spec.name, rows + count, rows, count))
        durations.add(RAW, spec.name, rows, since)
    durations.add(RAW, None, sum(r[2] for r in report), began)
    return _report(spark, report, BRONZE_REPORT)


FILES_REPORT = "source_file string, table_name string, lines_read bigint, rows_loaded bigint, rows_rejected bigint, first_rejected_line bigint"


def extract_files_load(spark: SparkSession, folder: str, warehouse: Warehouse, max_errors: int | None = 10) -> DataFrame:
    """Load the six raw tables from a folder of delivered CSV files, and report per file.

    Files feed tables, and lines are checked, as in ``bronze_load``.  Each file that feeds a table has a row, also if it holds
    nothing but a header: its data lines, how many were loaded and rejected, and the number of the first rejected line.
    """
    lines = delivery.numbered_lines(spark, folder)
    numbered = spark.table(warehouse.save(STAGING, "numbered_lines", lines).name)
    bronze_load(spark, numbered, warehouse, max_errors)
    name = extract.file_name(F.col("source_file"))
    table = F.coalesce(*[F.when(name == t.file_name, F.lit(t.name)) for t in RAW_TABLES])
    files = numbered.groupBy("source_file").agg(F.count_if(extract.is_data_line()).alias("lines_read")).withColumn("table_name", table).where("table_name is not null")
    bad = warehouse.read(QUARANTINE, "extract_rejects").groupBy("source_file").agg(F.count("*").alias("bad"), F.min("line_no").alias("first_rejected_line"))
    joined = files.join(bad, "source_file", "left").withColumn("rows_rejected", F.coalesce("bad", F.lit(0)))
    loaded = (F.col("lines_read") - F.col("rows_rejected")).alias("rows_loaded")
    return joined.select("source_file", "table_name", "lines_read", loaded, "rows_rejected", "first_rejected_line")


# -- cleansed layer -----------------------------------------------------------

SILVER_REPORT = "table_name string, rows_in bigint, rows_out bigint"


def _violation_metrics(table: str, df: DataFrame) -> dict:
    """Counts of declared-length violations (and NULL product ids) per column."""
    metrics = {}
    for col in CLEANSED_COLUMNS[table]:
        if isinstance(df.schema[col].dataType, T.StringType):
            limit = CLEANSED_TEXT_LIMITS.get((table, col), DEFAULT_TEXT_LIMIT)
            metrics[col] = F.count_if(visible_length(F.col(col)) > limit)
    if table == "crm_prd_info":
        metrics["prd_id"] = F.count_if(F.col("prd_id").isNull())
    return metrics


def silver_load(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    warehouse: Warehouse,
    as_of: dt.datetime | str | None = None,
    validate: bool = True,
    durations: Durations | None = None,
) -> DataFrame:
    """Rebuild the six cleansed tables, stamping each row with the load time.

    Each table is saved and counted, and its declared
    lengths and non-NULL product id are checked in the same pass; a violation
    stops the run before that table is replaced, naming table and column.
    ``validate=False`` skips the check, for jobs that only need the cleansed
    rows (``silver_schema_violations`` still reports them).
    """
    began = time.monotonic()
    durations = Durations() if durations is None else durations
    stamp = as_of_value(as_of)
    cleansed = silver.cleanse(raw, stamp)
    report = []
    for spec in RAW_TABLES:
        since = time.monotonic()
        out = cleansed[spec.name].withColumn("dwh_create_date", as_of_column(stamp))
        metrics = _violation_metrics(spec.name, cleansed[spec.name])
        saved = warehouse.save(CLEANSED, spec.name, out, **metrics)
        bad = {k: v for k, v in saved.metrics.items() if v}
        if bad and validate:
            cols = ", ".join(f"{k} ({v} rows)" for k, v in bad.items())
            raise LoadError(f"{spec.name}: declared schema violated in {cols}; table left unchanged", report)
        warehouse.show(saved)  # at once, so that a later stop leaves it loaded
        report.append((spec.name, raw[spec.name].count(), saved.row_count))
        durations.add(CLEANSED, spec.name, saved.row_count, since)
    durations.add(CLEANSED, None, sum(r[2] for r in report), began)
    return _report(spark, report, SILVER_REPORT)


DURATIONS_REPORT = "layer string, table_name string, row_count bigint, duration_seconds bigint"


def load_durations(spark: SparkSession, lines: DataFrame, warehouse: Warehouse, as_of: dt.datetime | str | None = None, max_errors: int | None = None) -> DataFrame:
    """Run the raw and the cleansed load and report how long each table and each layer took.

    The durations are kept as a table too, also those of the tables loaded before a failure, which then goes on.
    """
    durations = Durations()
    try:
        bronze_load(spark, lines, warehouse, max_errors, durations)
        silver_load(spark, warehouse.read_layer(RAW, RAW_NAMES), warehouse, as_of, durations=durations)
    finally:
        report = _report(spark, durations, DURATIONS_REPORT)
        warehouse.write(RUNS, "load_durations", report)
    return report


def read_cleansed(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The current cleansed tables, without the load stamp."""
    return {name: df.select(*CLEANSED_COLUMNS[name]) for name, df in warehouse.read_layer(CLEANSED, RAW_NAMES).items()}


# -- published layer ----------------------------------------------------------

GOLD_REPORT = "object_name string, row_count bigint"


def gold_publish(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Publish both dimensions and the fact over the current cleansed tables.

    All three are written before any is shown, since surrogate keys are renumbered on each build.
    """
    objects = gold.build_gold(read_cleansed(warehouse))
    saved = [warehouse.save(PUBLISHED, name, objects[name]) for name in PUBLISHED_OBJECTS]
    warehouse.show(*saved)
    return _report(spark, [(s.table, s.row_count) for s in saved], GOLD_REPORT)


# -- stored cube --------------------------------------------------------------

def _checked_cube(warehouse: Warehouse, strict: bool) -> SalesCube:
    """The cube over the published tables; when ``strict``, duplicate or missing keys stop the job."""
    pub = warehouse.read_layer(PUBLISHED, PUBLISHED_OBJECTS)
    if strict:
        keys = quality.dimension_key_check(pub["dim_customers"], pub["dim_products"]).count()
        rels = quality.cube_relationship_check(pub["fact_sales"], pub["dim_customers"], pub["dim_products"]).count()
        if keys or rels:
            raise LoadError(f"cube not stored: {keys} duplicate or NULL dimension keys, {rels} fact keys missing from their dimension")
    return SalesCube(pub["fact_sales"], pub["dim_customers"], pub["dim_products"], customers_resolved=True)


def cube_materialize(spark: SparkSession, warehouse: Warehouse, strict: bool = True) -> DataFrame:
    """Store the measures at product-and-customer grain.

    The dimension keys and the fact-to-dimension relationships are checked
    first; when ``strict`` and either check finds offenders, nothing is
    written.  Returns the stored rows.
    """
    warehouse.write(CUBE, CUBE_TABLE, _checked_cube(warehouse, strict).key_grain())
    return warehouse.read(CUBE, CUBE_TABLE)


PROCESS_REPORT = "dimension string, attribute string, member_count bigint, members_sold bigint"
# Dimension rows whose members one task writes.
MEMBER_ROWS_PER_TASK = 50_000
MEMBER_TABLES = {"customers": ("dim_customers", "customer_id"), "products": ("dim_products", "product_key")}


def cube_process(spark: SparkSession, warehouse: Warehouse, strict: bool = True) -> DataFrame:
    """Store the members of all attributes and the measures of the published star.

    Each dimension's members are stored as one row per attribute and dimension row: the member as text, the row's key,
    and whether that key was sold.  Reports how many members each attribute has, and how many were sold.
    Members and measures are shown together once all are written.
    """
    cube = _checked_cube(warehouse, strict)
    measures = warehouse.save(CUBE, CUBE_TABLE, cube.key_grain())
    stored, report = [measures], [("sales", "product_customer", measures.row_count, measures.row_count)]
    for dimension, (table, key) in MEMBER_TABLES.items():
        dim = warehouse.read(PUBLISHED, table)
        sold = spark.table(measures.name).select(F.col(key).alias("key")).where("key is not null").distinct().withColumn("sold", F.lit(True))
        texts = dim.select(F.col(key).alias("key"), *[F.col(a).cast("string").alias(a) for a in dim.columns])
        texts = texts.join(sold, "key", "left").withColumn("sold", F.coalesce("sold", F.lit(False)))
        # Each row becomes one per attribute, and the task that writes them sorts them all.
        texts = dealt_out(texts, counted_rows(dim), MEMBER_ROWS_PER_TASK, "key")
        members = texts.unpivot(["key", "sold"], dim.columns, "attribute", "member")
        stored.append(warehouse.save(CUBE, f"{dimension}_members", members, ["attribute"]))
        distinct = spark.table(stored[-1].name).groupBy("attribute", "member").agg(F.max("sold").alias("sold"))
        counts = {r.attribute: r for r in distinct.groupBy("attribute").agg(F.count("*").alias("n"), F.count_if("sold").alias("sold")).collect()}
        report += [(dimension, a, counts[a].n if a in counts else 0, counts[a].sold if a in counts else 0) for a in dim.columns]
    warehouse.show(*stored)
    return _report(spark, report, PROCESS_REPORT)


def stored_sales_by(warehouse: Warehouse, dimension: str, attribute: str) -> DataFrame:
    """Measures by one attribute, answered from the stored members and measures alone."""
    _, key = MEMBER_TABLES[dimension]
    members = warehouse.read(CUBE, f"{dimension}_members").where(F.col("attribute") == attribute).select("key", "member")
    # Every customer row with a sale's id counts in the star, whichever attribute is asked for.
    sums = warehouse.read(CUBE, CUBE_TABLE)
    if dimension == "products":
        repeats = warehouse.read(CUBE, "customers_members").where("attribute = 'customer_id'").groupBy(F.col("key").alias("customer_id")).count()
        sums = sums.join(repeats, "customer_id", "left").withColumns({m: F.col(m) * F.coalesce("count", F.lit(1)) for m in MEASURES})
    sums = sums.groupBy(F.col(key).alias("key")).agg(*[F.sum(m).alias(m) for m in MEASURES])
    return sums.join(members, "key", "left").groupBy("member").agg(*[F.sum(m).alias(m) for m in MEASURES])


# -- whole refresh ------------------------------------------------------------

REFRESH_REPORT = "stage string, table_name string, row_count bigint"
_STAGE_NAMES = ("raw", "cleansed", "published", "cube")


def warehouse_refresh(
    spark: SparkSession,
    lines: DataFrame,
    database: str,
    as_of: dt.datetime | str | None = None,
    max_errors: int | None = None,
    strict: bool = False,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the warehouse from raw extract lines to the stored cube.

    Stages run in order (raw, cleansed, published, cube), each reading only
    what the previous one left.  A completed stage records its row
    counts under ``run_id``; naming the same ``run_id`` after a stop skips the completed stages and redoes the rest,
    so a restart reproduces the same tables and report.  The record also holds a count and a hash sum of the lines: a
    ``run_id`` that was used for other lines is refused, so no delivery is taken for one already loaded.  ``stop_after`` ends
    the run after the named stage, as an operator would between stages.
    """
    stamp = as_of_value(as_of)
    run = run_id or uuid.uuid4().hex  # an unnamed run never takes over from another
    warehouse = Warehouse(spark, database)
    content = lines.agg(F.count("*"), F.sum(F.xxhash64("source_file", "line_no", "line").cast("decimal(38,0)"))).first()
    content = ":".join(map(str, content))
    steps = f"{database}.refresh_steps"
    done: dict[str, list[tuple]] = {}
    if spark.catalog.tableExists(steps):
        for r in spark.table(steps).where(F.col("run_id") == run).collect():
            if r.delivery != content:
                raise LoadError(f"run {run} has loaded another delivery; name a new run")
            done.setdefault(r.stage, []).append((r.stage, r.table_name, r.row_count))
    report: list[tuple] = []
    for stage in _STAGE_NAMES:
        if stage not in done:
            rows = _run_stage(spark, stage, lines, warehouse, stamp, max_errors, strict)
            record = _report(spark, rows, REFRESH_REPORT).select(F.lit(run).alias("run_id"), F.lit(content).alias("delivery"), "*")
            record.coalesce(1).write.mode("append").saveAsTable(steps)
            done = {k: v for k, v in done.items() if k in _STAGE_NAMES[: _STAGE_NAMES.index(stage)]} | {stage: rows}
        report.extend(done[stage])
        if stage == stop_after:
            break
    return _report(spark, report, REFRESH_REPORT)


def _run_stage(spark, stage, lines, warehouse, stamp, max_errors, strict) -> list[tuple]:
    if stage == "raw":
        return [(stage, r.table_name, r.rows_loaded) for r in bronze_load(spark, lines, warehouse, max_errors).collect()]
    if stage == "cleansed":
        report = silver_load(spark, warehouse.read_layer(RAW, RAW_NAMES), warehouse, stamp)
        return [(stage, r.table_name, r.rows_out) for r in report.collect()]
    if stage == "published":
        return [(stage, r.object_name, r.row_count) for r in gold_publish(spark, warehouse).collect()]
    return [(stage, CUBE_TABLE, cube_materialize(spark, warehouse, strict).count())]


# -- appending loader ---------------------------------------------------------

def append_load(warehouse: Warehouse, table: str, df: DataFrame, times: int = 1) -> DataFrame:
    """Append ``df`` to ``table`` ``times`` times without truncating, matching
    columns by name, as the per-table loaders do; each run adds a copy."""
    name = warehouse.name("appended", table)
    for _ in range(times):
        df.write.mode("append").saveAsTable(name)
    return warehouse.spark.table(name)
