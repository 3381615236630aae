"""A stored table of current rows that takes batches of row versions as upserts.

Rows are dealt to hash buckets of their ticket_id.  A merge writes the batch's
newest versions as a new layer of the buckets they fall in and reads nothing
of the history; a bucket with too many layers is folded into one.  What the
table holds is said by a small manifest, one JSON file for each version of the
table.  It appears in one step, after its data, so a merge that was stopped
half-way leaves the table as it was.

    <root>/versions/0000000007.json    buckets and their layers
    <root>/data/<layer>/bucket=12/     Parquet files
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.sources.tickets import merge_ticket_versions

#: Buckets of a new table.  A bucket should stay below some GB.
BUCKETS = 64
#: Layers a bucket may have before it is folded.
MAX_LAYERS = 8


class StateTable:
    """The newest version of every ticket, for any columns that include
    ticket_id and updated_at."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, buckets: int = BUCKETS,
                 max_layers: int = MAX_LAYERS):
        self.spark, self.root, self.schema, self.max_layers = spark, root.rstrip("/"), schema, max_layers
        self._empty = {"version": 0, "buckets": buckets, "batch": None, "source": None, "layers": {}}
        self._jvm = spark.sparkContext._jvm
        self._files = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(f.getPath().getName() for f in self._files.listStatus(path)) if self._files.exists(path) else []

    def manifest(self, before_batch: int | None = None) -> dict:
        """The newest manifest, or the newest from before a stream's batch."""
        for name in reversed([n for n in self._names("versions") if n.endswith(".json")]):
            stream = self._files.open(self._path("versions", name))
            try:
                found = json.loads(bytes(stream.readAllBytes()).decode())
            finally:
                stream.close()
            if before_batch is None or found["batch"] is None or found["batch"] < before_batch:
                return found
        return self._empty

    def _publish(self, manifest: dict) -> None:
        name = f"{manifest['version']:010d}.json"
        draft, final = self._path("versions", f".{name}.{uuid.uuid4().hex}"), self._path("versions", name)
        stream = self._files.create(draft, False)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another job has merged into {self.root} at the same time; merge the batch again")

    def _scan(self, manifest: dict, buckets: list[str]) -> DataFrame:
        """Stored rows of some buckets: current as they are where a bucket has one layer."""
        def rows(chosen: list[str]) -> DataFrame:
            folders = [f"{self.root}/data/{layer}/bucket={b}" for b in chosen for layer in manifest["layers"][b]]
            return self.spark.read.schema(self.schema).parquet(*folders)

        single = [b for b in buckets if len(manifest["layers"][b]) == 1]
        layered = [b for b in buckets if len(manifest["layers"][b]) > 1]
        parts = [rows(single)] if single else []
        parts += [merge_ticket_versions(rows(layered)).select(*self.schema.names)] if layered else []
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def read(self, before_batch: int | None = None) -> DataFrame:
        """The whole table, one row per ticket."""
        manifest = self.manifest(before_batch)
        return self._scan(manifest, list(manifest["layers"]))

    def read_like(self, tickets: DataFrame, before_batch: int | None = None) -> DataFrame:
        """The stored rows of the tickets given, from the buckets they fall in."""
        manifest = self.manifest(before_batch)
        wanted = tickets.select("ticket_id").distinct()
        hit = wanted.select(self._bucket(manifest).alias("b")).distinct().collect()
        buckets = [str(row["b"]) for row in hit if str(row["b"]) in manifest["layers"]]
        return self._scan(manifest, buckets).join(wanted, "ticket_id", "left_semi")

    @staticmethod
    def _bucket(manifest: dict):
        return F.pmod(F.xxhash64("ticket_id"), F.lit(manifest["buckets"]))

    def _write(self, rows: DataFrame, manifest: dict) -> tuple[str, list[str]]:
        """Write rows as a layer; returns its name and the buckets it has."""
        layer = f"{manifest['version'] + 1:010d}-{uuid.uuid4().hex[:12]}"
        # Rebalancing gives each bucket few files, and splits one that is large.
        (rows.select(*self.schema.names, self._bucket(manifest).alias("bucket")).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(f"{self.root}/data/{layer}"))
        return layer, [n.removeprefix("bucket=") for n in self._names(f"data/{layer}") if n.startswith("bucket=")]

    def merge(self, versions: DataFrame, batch: int | None = None, source: str | None = None) -> None:
        """Upsert row versions: of each ticket, the greatest updated_at stays.

        Merging rows again changes nothing, and an older version never replaces
        a newer one.  `batch` is the id of a stream's batch; one that is already
        in the table is passed over.  `source` is kept in the manifest.
        """
        manifest = self.manifest()
        if batch is not None and manifest["batch"] is not None and batch <= manifest["batch"]:
            return
        layer, buckets = self._write(merge_ticket_versions(versions), manifest)
        layers = {**manifest["layers"], **{b: [*manifest["layers"].get(b, []), layer] for b in buckets}}
        full = [b for b in buckets if len(layers[b]) > self.max_layers]
        if full:
            folded, kept = self._write(self._scan({**manifest, "layers": layers}, full), manifest)
            layers.update({b: [folded] for b in kept})
        self._publish({**manifest, "version": manifest["version"] + 1, "layers": layers,
                       "batch": manifest["batch"] if batch is None else batch, "source": source or manifest["source"]})

    def unused_layers(self) -> list[str]:
        """Data folders that the newest manifest no longer names.  Nothing here
        deletes them: readers of an older version may still need them."""
        used = {layer for layers in self.manifest()["layers"].values() for layer in layers}
        return [f"{self.root}/data/{layer}" for layer in self._names("data") if layer not in used]
