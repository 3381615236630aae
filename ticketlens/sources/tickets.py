"""Ticket export: declared-schema scan, cached range extract and version merge."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens import schema, storage


class SchemaError(ValueError):
    """The input lacks a column the job requires."""


def conform(df: DataFrame, declared, required) -> DataFrame:
    """Cast a table to a declared schema, failing on missing required columns.

    Optional columns the input lacks are added as typed NULLs, extra columns
    are dropped, and the column order follows the declaration.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise SchemaError(f"input lacks required columns: {', '.join(missing)}")
    cols = []
    for f in declared.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """All stored ticket rows (every version and repeat) under the declared schema."""
    return conform(spark.read.parquet(path), schema.TICKETS, schema.TICKETS_REQUIRED)


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def scan_tickets(spark: SparkSession, path: str, start="2023-01-01", end="2024-12-31") -> DataFrame:
    """Stored rows whose partition_date lies in [start, end], both included.

    The range predicate is on the bare partition column, so it prunes
    partitions of a partitioned export and is pushed into the Parquet scan.
    """
    lo, hi = _as_date(start), _as_date(end)
    return read_tickets(spark, path).where(F.col("partition_date").between(F.lit(lo), F.lit(hi)))


def extract_tickets_range(
    spark: SparkSession,
    path: str,
    start="2023-01-01",
    end="2024-12-31",
    cache_root: str | None = None,
) -> DataFrame:
    """Cached range extract of the ticket export.

    The extract is written below a folder named for the source and the date
    range, partitioned by partition_date.  A rerun with the
    same range reads it back when it is complete (Spark's _SUCCESS marker); a
    partial extract from a stopped run has no marker and is rewritten.
    """
    lo, hi = _as_date(start), _as_date(end)
    source_tag = hashlib.sha1(path.encode()).hexdigest()[:10]
    root = cache_root or storage.work_path(spark, "extracts")
    target = f"{root}/tickets_{source_tag}_{lo.isoformat()}_{hi.isoformat()}"
    if not storage.is_complete(spark, target):
        # Rebalancing brings each day together, so a day becomes one file, or a few
        # of even size if it is large, however many splits the scan has.
        (
            scan_tickets(spark, path, lo, hi)
            .hint("rebalance", "partition_date")
            .write.mode("overwrite")
            .option("maxRecordsPerFile", 5_000_000)
            .partitionBy("partition_date")
            .parquet(target)
        )
    return spark.read.schema(schema.TICKETS).parquet(target).select(*schema.TICKET_COLUMNS)


def merge_ticket_versions(versions: DataFrame) -> DataFrame:
    """Current state: one row per ticket_id, the version with the greatest updated_at.

    Each scan split keeps only its newest row per ticket before the one shuffle
    on ticket_id.  Rows that tie on (ticket_id, updated_at) are identical copies,
    so the winner is unique.  Merging is associative: merge(a ∪ merge(b)) = merge(a ∪ b).
    """
    newest_first = Window.partitionBy("ticket_id").orderBy(F.col("updated_at").desc())
    return (versions.withColumn("_version", F.row_number().over(newest_first))
            .where(F.col("_version") == 1).drop("_version").select(
                "ticket_id", *[c for c in versions.columns if c != "ticket_id"]))


def upsert_versions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of exported versions to a current-state table."""
    return merge_ticket_versions(current.unionByName(batch))
