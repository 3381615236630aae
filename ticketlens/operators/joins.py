"""Join helpers for lookup tables whose size is only known at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticketlens.storage import cut_lineage


def sized_lookup(table: DataFrame) -> DataFrame:
    """Store a derived lookup table, so that Spark knows its size in bytes.

    Fitted maps (encodings, rates) are aggregates whose size depends on the
    data.  Read back from files, they are broadcast when they are below
    `spark.sql.autoBroadcastJoinThreshold` and joined by shuffle otherwise.
    """
    return cut_lineage(table)
