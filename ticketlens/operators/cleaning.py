"""Clean current tickets, data-quality flags and the ticket profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import fold, trim_code, unclean

FOLDED_TEXT = ["type", "subtype", "category", "agency"]

# City bounding boxes.  The heat-map box is closed, the clustering box open.
HEAT_BOX = {"lat": (-23.2, -22.6), "lon": (-43.9, -43.0)}
CLUSTER_BOX = {"lat": (-23.1, -22.7), "lon": (-43.8, -43.1)}


def _nan_to_null(c: str):
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c))


def normalize_tickets(current: DataFrame) -> DataFrame:
    """Typed, folded current tickets ("clean tickets").

    Text keys are folded (NFC, trimmed, spaces collapsed, lower case), the
    district code is trimmed, NaN coordinates become NULL and the opening date
    (no zone conversion) is added.  No ticket is dropped.
    """
    return current.select(
        "ticket_id",
        "opened_at",
        "closed_at",
        "updated_at",
        "partition_date",
        F.to_date("opened_at").alias("open_date"),
        *[fold(c).alias(c) for c in FOLDED_TEXT],
        "status",
        trim_code("district_id").alias("district_id"),
        _nan_to_null("latitude").alias("latitude"),
        _nan_to_null("longitude").alias("longitude"),
        "address",
    )


def in_box(box: dict, closed: bool) -> F.Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    (la0, la1), (lo0, lo1) = box["lat"], box["lon"]
    if closed:
        inside = lat.between(la0, la1) & lon.between(lo0, lo1)
    else:
        inside = (lat > la0) & (lat < la1) & (lon > lo0) & (lon < lo1)
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon) & inside


def ticket_quality_flags(versions: DataFrame, districts: DataFrame) -> DataFrame:
    """One row per ticket: version counts and boolean rule failures.

    A single aggregate on ticket_id both picks the newest version and counts
    stored rows and distinct versions (copies share ticket_id and updated_at).
    The district check is a broadcast join against the fixed-size dimension.
    """
    cols = [c for c in versions.columns if c != "ticket_id"]
    per_ticket = versions.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("updated_at").alias("n_versions"),
        F.max_by(F.struct(*cols), F.col("updated_at")).alias("r"),
    )
    known = F.broadcast(districts.select(F.col("district_id").alias("_known_id")).distinct())
    t = per_ticket.select("ticket_id", "n_rows", "n_versions", "r.*").withColumn(
        "_did", trim_code("district_id")
    )
    t = t.join(known, t["_did"] == known["_known_id"], "left")
    lat, lon = F.col("latitude"), F.col("longitude")
    coords_missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    (la0, la1), (lo0, lo1) = HEAT_BOX["lat"], HEAT_BOX["lon"]
    inside = lat.between(la0, la1) & lon.between(lo0, lo1)
    flags = {
        "negative_duration": F.coalesce(F.col("closed_at") < F.col("opened_at"), F.lit(False)),
        "still_open": F.col("closed_at").isNull(),
        "coords_missing": coords_missing,
        "coords_outside": ~coords_missing & ~inside,
        "district_unknown": F.col("_known_id").isNull(),
        "partition_mismatch": F.coalesce(
            F.col("partition_date") != F.to_date("opened_at"), F.lit(True)
        ),
        "text_unclean": unclean("type") | unclean("subtype") | unclean("agency") | unclean("category"),
    }
    out = t.select("ticket_id", "n_rows", "n_versions", *[v.alias(k) for k, v in flags.items()])
    any_issue = None
    for k in flags:
        if k == "still_open":
            continue
        any_issue = F.col(k) if any_issue is None else any_issue | F.col(k)
    return out.withColumn("any_issue", any_issue)


def quality_report(flags: DataFrame) -> DataFrame:
    """Per-flag failure counts, in long form (flag, n_tickets)."""
    names = [c for c in flags.columns if c not in ("ticket_id", "n_rows", "n_versions")]
    agg = flags.agg(*[F.count_if(F.col(c)).alias(c) for c in names])
    return agg.unpivot([], names, "flag", "n_tickets")


def write_quality_outputs(flags: DataFrame, current: DataFrame, root: str) -> None:
    """Quarantine the failing tickets (with their flags) and write the report."""
    failing = flags.where("any_issue")
    current.join(failing, "ticket_id").write.mode("overwrite").parquet(f"{root}/quarantine")
    quality_report(flags).coalesce(1).write.mode("overwrite").parquet(f"{root}/validation_report")


def ticket_profile(clean: DataFrame) -> DataFrame:
    """One-row profile: volume, date span, coordinate quality, distinct levels."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.min("partition_date").alias("first_day"),
        F.max("partition_date").alias("last_day"),
        F.try_divide(F.count_if(F.col("latitude").isNull()), F.count(F.lit(1))).alias(
            "missing_lat_share"
        ),
        F.try_divide(F.count_if(in_box(CLUSTER_BOX, closed=False)), F.count(F.lit(1))).alias(
            "valid_point_share"
        ),
        F.count_distinct("type").alias("n_types"),
        F.count_distinct("subtype").alias("n_subtypes"),
    )
