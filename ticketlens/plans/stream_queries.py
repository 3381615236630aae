"""Streaming queries: run each stream over the export until it is consumed.

Progress and state live in a checkpoint below the shared folder, named for
the source, so a rerun resumes where the last one stopped and reads no row
twice.  Each query returns the table the stream maintains.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ticketlens import storage
from ticketlens.streaming import tickets as st


def _root(spark: SparkSession, data_dir: str, name: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return storage.work_path(spark, "streams", f"{name}-{tag}")


def _export(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """The folder to watch and the files to read in it.  The export is a folder
    of part files, or one file inside the data folder."""
    path = f"{data_dir.rstrip('/')}/tickets.parquet"
    return (path, None) if storage.is_folder(spark, path) else (data_dir, "tickets.parquet")


def stream_ticket_state(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _root(spark, data_dir, "ticket_state")
    source, files = _export(spark, data_dir)
    st.run_ticket_state(spark, source, root, file_glob=files)
    return st.current_state(spark, root)


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _root(spark, data_dir, "daily_demand")
    source, files = _export(spark, data_dir)
    st.run_daily_demand(spark, source, root, file_glob=files)
    return st.daily_totals(spark, root)


def stream_lookback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _root(spark, data_dir, "lookback_counts")
    source, files = _export(spark, data_dir)
    st.run_lookback_counts(spark, source, root, file_glob=files)
    return st.lookback_table(spark, root)
