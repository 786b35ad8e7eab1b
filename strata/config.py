"""Run settings: the load time of a run and the shared folders a job writes to."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Reporting date of the named reports in ``strata.plans.queries``: fixing it
# makes their results reproducible.  Loads default to the current time.
REPORT_AS_OF = dt.datetime(2025, 1, 1)


def as_of_value(as_of: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Normalise a load time; None reads the clock once for the whole run."""
    if as_of is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime(as_of.year, as_of.month, as_of.day)


def as_of_column(as_of: dt.datetime | dt.date | str | None) -> Column:
    """The load time as a ``timestamp_ntz`` literal."""
    return F.lit(as_of_value(as_of).isoformat(sep=" ")).cast("timestamp_ntz")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Where that is unset, a folder in the session's warehouse, which executors share too.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run's tables, under the shared folder."""
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/strata/{kind}/{stamp}-{uuid.uuid4().hex[:12]}"


def new_database_name(kind: str) -> str:
    """A catalog database name for one run's tables."""
    return f"strata_{kind}_{uuid.uuid4().hex[:12]}"
