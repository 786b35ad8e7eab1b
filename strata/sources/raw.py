"""Reading the raw layer from a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import RAW_BY_NAME, RAW_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table of a folder, whole or by column.

    Raw tables are read with their declared column order; the scan reads only
    the columns a plan uses, since Catalyst prunes the rest.
    """
    df = spark.read.parquet(table_path(folder, name))
    spec = RAW_BY_NAME.get(name)
    if spec is not None:
        df = df.select(*[df[c].cast(t.spark_type).alias(c) for c, t in ((x.name, x) for x in spec.columns)])
    return df.select(*columns) if columns is not None else df


def read_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six raw tables of a folder, keyed by name."""
    return {t.name: read_table(spark, folder, t.name) for t in RAW_TABLES}
