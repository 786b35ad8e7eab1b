"""Stream sales-detail extract lines into the typed raw sales table.

Lines arrive as Parquet files of (source_file, line_no, line) in a folder.
Each micro-batch is parsed and validated exactly as the batch raw load does
(``strata.sources.extract``); accepted rows are appended to the raw sales table, which
the cleansed load reads, and rejected lines go to a quarantine.

Exactly-once: after a stop, Structured Streaming restarts from its checkpoint and
replays the unfinished batch with the same files.  Both tables keep each line's file,
number and batch, so a replay appends only the lines that the interrupted attempt did not.

A full raw load replaces the sales table, streamed rows included.  A stream started
after it goes on from the loaded rows; one that runs meanwhile has to be restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.plans.pipeline import QUARANTINE, RAW
from strata.schemas import CRM_SALES_DETAILS
from strata.sources import extract
from strata.sources.warehouse import Warehouse

IDENTITY = ["source_file", "line_no"]
REJECTS = "sales_stream_rejects"


def _append_once(rows: DataFrame, table: str, batch_id: int) -> None:
    """Append the rows of a batch that an earlier attempt at it has not appended yet."""
    there = rows.sparkSession.table(table).where(F.col("batch_id") == batch_id).select(*IDENTITY)
    missing = rows.join(there, IDENTITY, "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long"))
    missing.write.mode("append").partitionBy("batch_id").saveAsTable(table)


def _write_batch(warehouse: Warehouse, accepted: str, rejected: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = extract.parse_lines(batch, CRM_SALES_DETAILS).persist()
        try:
            _append_once(extract.accepted_rows(parsed, CRM_SALES_DETAILS, with_identity=True), accepted, batch_id)
            _append_once(extract.rejected_lines(parsed), rejected, batch_id)
        finally:
            parsed.unpersist()
        # A stream works in a session of its own; let the caller's see the new files.
        for table in (accepted, rejected):
            warehouse.spark.catalog.refreshTable(table)

    return write


def _tables(warehouse: Warehouse) -> tuple[str, str]:
    """The tables that take accepted rows and rejected lines."""
    batch = T.StructField("batch_id", T.LongType())
    lines = warehouse.spark.createDataFrame([], extract.EXTRACT_SCHEMA)
    parsed = extract.parse_lines(lines, CRM_SALES_DETAILS)
    rows = T.StructType([*extract.accepted_rows(parsed, CRM_SALES_DETAILS, with_identity=True).schema, batch])
    rejects = T.StructType([*extract.rejected_lines(parsed).schema, batch])
    return (
        warehouse.appendable(RAW, CRM_SALES_DETAILS.name, rows, [*IDENTITY, "batch_id"], "batch_id"),
        warehouse.appendable(QUARANTINE, REJECTS, rejects, ["batch_id"], "batch_id"),
    )


def start_sales_stream(
    warehouse: Warehouse,
    lines_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``lines_dir``; returns the running query.

    ``available_now`` processes everything present and stops, as a scheduled
    job would; otherwise the query keeps polling for new files.
    """
    reader = warehouse.spark.readStream.schema(extract.EXTRACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(lines_dir)
    sales_lines = lines.where(extract.file_name(lines["source_file"]) == CRM_SALES_DETAILS.file_name)
    writer = sales_lines.writeStream.foreachBatch(_write_batch(warehouse, *_tables(warehouse))).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_sales_rows(warehouse: Warehouse) -> DataFrame:
    """The streamed rows of the raw sales table with their line identity.

    There are none before the first stream, nor after a full load until a stream is started again.
    """
    name = warehouse.appended(RAW, CRM_SALES_DETAILS.name)
    if name is None:
        raise LookupError("no stream feeds the raw sales table")
    return warehouse.spark.table(name).where("batch_id is not null").select(*IDENTITY, *CRM_SALES_DETAILS.column_names)


def read_sales_rejects(warehouse: Warehouse) -> DataFrame:
    """The rejected lines of the stream, with reasons."""
    return warehouse.read(QUARANTINE, REJECTS)
