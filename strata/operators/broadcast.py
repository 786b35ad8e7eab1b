"""Joins and shuffles by counted size: lookups that broadcast small tables and spread frequent keys, and tasks of few rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rough bytes per row of a lookup table (a short key and a few values).
DEFAULT_ROW_BYTES = 64

# Keys looked up by many tasks each; any other key holds less than a hundredth of the rows.
FREQUENT_KEYS = 100

_row_counts: dict[tuple[int, int], int] = {}


def counted_rows(df: DataFrame) -> int:
    """Row count of a plan, remembered per plan so a check runs once."""
    key = (id(df.sparkSession), df.semanticHash())
    if key not in _row_counts:
        _row_counts[key] = df.count()
    return _row_counts[key]


def broadcast_if_small(df: DataFrame, row_bytes: int = DEFAULT_ROW_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when its rows times ``row_bytes`` fit
    ``spark.sql.autoBroadcastJoinThreshold``; otherwise ``df`` unchanged, so
    the join stays a shuffled join that scales with the data.

    Meant for dimension-side inputs that are already materialised (for
    example after numbering), where counting is a cheap scan.
    """
    limit = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    limit_bytes = _bytes(limit)
    if limit_bytes < 0:
        return df
    return F.broadcast(df) if counted_rows(df) * row_bytes <= limit_bytes else df


def left_lookup(df: DataFrame, key: str, table: DataFrame, table_key: str, row_bytes: int = DEFAULT_ROW_BYTES) -> DataFrame:
    """Left join of ``df`` to every row of ``table`` whose ``table_key`` equals ``key``, a whole number.

    A table too large to broadcast is joined by a shuffle.  There the rows of the most frequent keys, and those
    without a key, are dealt out over all tasks, each of which gets these keys' few rows of ``table``.
    """
    small = broadcast_if_small(table, row_bytes)
    if small is not table:
        return df.join(small, df[key] == small[table_key], "left")
    # Several shares a task, so that chance deals them out evenly.
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).count()
    frequent = [r.key for r in counts.orderBy(F.desc("count"), "key").limit(FREQUENT_KEYS).collect()]
    share = F.when(F.col(key).isNull() | F.col(key).isin(frequent), F.pmod(F.xxhash64(*df.columns), F.lit(parts)).cast("int")).otherwise(0)
    shares = F.when(F.col(table_key).isin(frequent), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    rows, found = df.withColumn("__share", share), table.withColumn("__table_share", F.explode(shares))
    return rows.join(found, (rows[key] == found[table_key]) & (rows["__share"] == found["__table_share"]), "left").drop("__share", "__table_share")


def dealt_out(df: DataFrame, rows: int, most: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt out by ``keys`` over so many tasks that each gets about ``most`` of them.

    Without a number, adaptive execution would merge partitions by their compressed size, which says little about the memory that their rows take.
    """
    return df.repartition(max(1, -(-rows // most)), *keys)


def _bytes(text: str) -> int:
    text = text.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)
