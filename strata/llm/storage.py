"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.config import new_run_folder


def written(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back; ``options`` are the writer's.

    Later stages start from the written files, so a lost executor costs no
    more than the tasks it was running.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, 'llm')}/{name}"
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
