"""Requests that report a nearby problem again while the earlier one is open."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.cleaning import CLUSTER_BOX, in_box

EARTH_RADIUS_M = 6_371_000.0


def repeat_requests(clean: DataFrame, radius: float = 100.0) -> DataFrame:
    """Tickets that repeat at least one other, with the earliest one they repeat.

    A ticket repeats an earlier one of its subtype that was still open when it
    was opened and lies at most `radius` metres away.  Returns ticket_id,
    first_ticket_id (earliest opened, then smallest id), n_repeated and
    distance_m to the first one.  Repeats are not chained.

    Tickets are laid on a grid whose cells are as wide as the radius, so a
    ticket meets only those of its own and the eight cells around it.
    """
    turn = radius / EARTH_RADIUS_M
    farthest = math.radians(max(abs(x) for x in CLUSTER_BOX["lat"]))
    across = 2 * math.asin(min(1.0, math.sin(min(turn, math.pi) / 2) / math.cos(farthest)))
    slack = 1 + 1e-9  # rounding must not put two points at the radius two cells apart
    located = clean.where(in_box(CLUSTER_BOX, closed=False) & F.col("subtype").isNotNull()).select(
        "ticket_id", "subtype", "opened_at", "closed_at", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"))
    cell = [F.floor(F.col("lat") / (turn * slack)), F.floor(F.col("lon") / (across * slack))]
    a = located.select("*", cell[0].alias("y"), cell[1].alias("x")).alias("a")
    around = F.array(*[F.struct((cell[0] + i).alias("y"), (cell[1] + j).alias("x")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    b = located.select("*", F.explode(around).alias("cell")).select("*", "cell.*").alias("b")
    half = [F.pow(F.sin((F.col(f"a.{c}") - F.col(f"b.{c}")) / 2), 2) for c in ("lat", "lon")]
    distance = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(
        F.lit(1.0), half[0] + F.cos("a.lat") * F.cos("b.lat") * half[1])))
    still_open = F.col("a.closed_at").isNull() | (F.col("a.closed_at") > F.col("b.opened_at"))
    met = b.join(a, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("subtype", "y", "x")]
                 + [F.col("a.opened_at") < F.col("b.opened_at"), still_open, distance <= radius])
    first = F.min(F.struct("a.opened_at", "a.ticket_id", distance.alias("distance_m")))
    return met.groupBy(F.col("b.ticket_id").alias("ticket_id")).agg(first.alias("f"), F.count("*").alias("n_repeated")).select(
        "ticket_id", F.col("f.ticket_id").alias("first_ticket_id"), "n_repeated", "f.distance_m")
