"""Structured Streaming over the ticket export.

The export is read as a file stream in stored (export) order: versions of a
ticket and exact repeats arrive separately, some weeks late.  Three jobs
keep tables current:

* ticket state - every micro-batch is upserted into a `StateTable`.
* daily demand - tickets that a batch adds or moves to another day change the
  stored totals of those days by +1 and -1.
* lookback counts - tickets that a batch adds, or moves to another time or key,
  change the stored counts of their own hours by +1 and -1.  The seven-day load
  of any ticket follows from the hour counts, so a late ticket corrects all
  loads that it falls in without touching them.

The last two keep each ticket's place in a narrow `StateTable` and read from it
only the buckets of the batch's tickets.  Every output names its batch id, and
a batch that is replayed after a stop starts from the state before it, so
together with the query checkpoint no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens import schema, storage
from ticketlens.functions.text import fold, or_unknown, trim_code
from ticketlens.operators.windows import bucket_counts, lookback_counts
from ticketlens.sources.state_table import StateTable
from ticketlens.sources.tickets import merge_ticket_versions

LOOKBACK_KEYS = {"district_count_7d": "district_id", "type_count_7d": "type"}


def ticket_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                  file_glob: str | None = None) -> DataFrame:
    """The export folder as a stream of rows with the declared ticket schema.

    `file_glob` limits the stream to matching file names in the folder.
    """
    reader = spark.readStream.schema(schema.TICKETS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    q = query_writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


def ticket_table(spark: SparkSession, root: str) -> StateTable:
    return StateTable(spark, f"{root}/table", schema.TICKETS)


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The current-state table that `run_ticket_state` maintains: one row per ticket."""
    return ticket_table(spark, root).read()


def run_ticket_state(spark: SparkSession, source: str, root: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     file_glob: str | None = None):
    """Maintain the current-state ticket table from the export stream."""
    stream = ticket_stream(spark, source, max_files_per_trigger, file_glob)
    writer = stream.writeStream.foreachBatch(lambda df, bid: ticket_table(spark, root).merge(df, batch=bid))
    return _run(writer, f"{root}/_checkpoint", available_now)


def _write_differences(batch: DataFrame, batch_id: int, places: StateTable, count, out: str) -> None:
    """Store by how much a batch changes counts, then the tickets' new places.

    `count` turns ticket places into rows with a count n.  A ticket whose
    newest version is new counts +1 at its place and -1 at the one it had
    before this batch.
    """
    new = storage.cut_lineage(merge_ticket_versions(batch).select(*places.schema.names))
    old = storage.cut_lineage(places.read_like(new, before_batch=batch_id))
    known = old.select("ticket_id", F.col("updated_at").alias("known_at"))
    newer = new.join(known, "ticket_id", "left").where("known_at IS NULL OR updated_at > known_at").drop("known_at")
    gone = old.join(newer.select("ticket_id"), "ticket_id", "left_semi")
    changes = count(newer).unionByName(count(gone).withColumn("n", -F.col("n")))
    keys = [c for c in changes.columns if c != "n"]
    (changes.groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0")
     .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))
    places.merge(new, batch=batch_id)


def _summed(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Stored differences added up: the current counts."""
    declared = T.StructType.fromDDL(f"{columns}, n long")
    found = spark.read.schema(declared).parquet(path) if storage.path_exists(spark, path) else spark.createDataFrame([], declared)
    return found.groupBy(*declared.names[:-1]).agg(F.sum("n").alias("n")).where("n > 0")


# --------------------------------------------------------- daily demand


def _places(spark: SparkSession, root: str, columns: str) -> StateTable:
    return StateTable(spark, f"{root}/places", T.StructType.fromDDL(f"ticket_id string, updated_at timestamp_ntz, {columns}"))


def write_day_differences(batch: DataFrame, batch_id: int, root: str) -> None:
    """Move changed tickets between days: -1 on the old day, +1 on the new one."""
    places = _places(batch.sparkSession, root, "partition_date date")
    _write_differences(batch, batch_id, places, lambda tickets: tickets.where("partition_date IS NOT NULL").groupBy(
        F.col("partition_date").alias("date")).agg(F.count("*").alias("n")), f"{root}/days")


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """The daily table: days that have tickets, with their number."""
    return _summed(spark, f"{root}/days", "date date").withColumnRenamed("n", "total_tickets")


def run_daily_demand(spark: SparkSession, source: str, root: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     file_glob: str | None = None):
    stream = ticket_stream(spark, source, max_files_per_trigger, file_glob).select(
        "ticket_id", "updated_at", "partition_date")
    writer = stream.writeStream.foreachBatch(lambda df, bid: write_day_differences(df, bid, root))
    return _run(writer, f"{root}/_checkpoint", available_now)


# ------------------------------------------------------ lookback counts

_LOAD_PLACE = "opened_at timestamp_ntz, district_id string, type string"


def write_hour_differences(batch: DataFrame, batch_id: int, root: str) -> None:
    """Change the stored hour counts of the tickets that a batch adds or moves."""
    keyed = batch.select("ticket_id", "updated_at", "opened_at", or_unknown(trim_code("district_id")).alias("district_id"),
                         or_unknown(fold("type")).alias("type"))
    _write_differences(keyed, batch_id, _places(batch.sparkSession, root, _LOAD_PLACE),
                       lambda tickets: bucket_counts(tickets, LOOKBACK_KEYS), f"{root}/hours")


def lookback_table(spark: SparkSession, root: str, targets: DataFrame | None = None, days: int = 7) -> DataFrame:
    """District and type load in the `days` before each ticket, late arrivals included.

    With `targets` (a ticket_id column), only for those tickets: their loads
    come from the stored hour counts and the tickets of the first and last hour.
    """
    return lookback_counts(_places(spark, root, _LOAD_PLACE).read(), LOOKBACK_KEYS, days=days, targets=targets,
                           counts=_summed(spark, f"{root}/hours", "kind string, key string, bucket long"))


def run_lookback_counts(spark: SparkSession, source: str, root: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        file_glob: str | None = None):
    stream = ticket_stream(spark, source, max_files_per_trigger, file_glob)
    writer = stream.writeStream.foreachBatch(lambda df, bid: write_hour_differences(df, bid, root))
    return _run(writer, f"{root}/_checkpoint", available_now)
