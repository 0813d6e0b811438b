"""A partitioned merge-on-read Parquet table: changes are appended as layers and deduplicated at read time."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foresail.operators.series import get_latest_records
from foresail.sources import files
from foresail.sources.versions import current_version, new_version

MANIFEST_FILE = "_contents.json"

# A partition's newest layers are compacted once there are this many and the oldest is no larger than the rest combined.
_COMPACTION_THRESHOLD = 6


@dataclass(frozen=True)
class TableManifest:
    """Metadata describing one version of a table.

    ``layers`` maps each partition to the versions that contain its rows, oldest first, with their sizes in bytes. Rows
    are deduplicated by ``key``, keeping the one with the highest ``order``, or the one from the newest layer if no
    order is set. Tables without a key are not deduplicated.
    """

    schema: dict
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    layers: dict[str, dict[str, int]] = field(default_factory=dict)
    batch_id: int | None = None

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> TableManifest | None:
        """Load the current manifest of the table at ``path``, or return None if there is no such table."""
        version_path = current_version(spark, path)
        if version_path is None or not files.exists(
            spark, files.spark_path(version_path, MANIFEST_FILE)
        ):
            return None
        return cls(
            **json.loads(
                files.read_bytes(spark, files.spark_path(version_path, MANIFEST_FILE))
            )
        )

    def read(
        self,
        spark: SparkSession,
        path: str,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read this snapshot. Only multi-layer partitions are shuffled to deduplicate, after ``key_filter`` runs."""

        def scan_partitions(partitions: Iterable[str]) -> DataFrame:
            folders = [
                files.spark_path(path, version, name)
                for name in partitions
                for version in self.layers[name]
            ]
            df = spark.read.schema(StructType.fromJson(self.schema)).parquet(*folders)
            layer_version = F.regexp_extract(
                "_metadata.file_path", r"/v(\d+)/[^/]*/[^/]*\z", 1
            ).cast("int")
            return df.withColumn("_layer", layer_version).transform(
                key_filter or (lambda df: df)
            )

        partitions_to_merge = [
            name
            for name, versions in self.layers.items()
            if self.key and len(versions) > 1
        ]
        df = scan_partitions(sorted(self.layers.keys() - set(partitions_to_merge)))
        if partitions_to_merge:
            df = df.unionByName(
                get_latest_records(
                    scan_partitions(partitions_to_merge),
                    self.key,
                    self.order or ["_layer"],
                )
            )
        return df.drop("_layer")


class Layer(NamedTuple):
    """The result of a merge: the rows written, the affected partitions, and whether any of them already had data."""

    rows: DataFrame
    partitions: list[str]
    overlaps: bool


class MergedTable:
    """A Parquet table at ``path``, partitioned by the integer that ``partition`` derives from each row's key.

    A merge writes only the incoming rows, as a new layer, so its cost is proportional to the size of the changes.
    Similarly sized layers are compacted later, which keeps both the layer count and write amplification logarithmic.
    Each commit is atomic, so an interrupted one has no effect. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_name: str,
        partition: Column,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._empty = TableManifest(schema.jsonValue(), key, order)
        self._partition_name = partition_name
        self._partition = partition
        self._own_versions: set[str] = set()

    def read(
        self,
        partitions: Iterable[str] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions`` and filtered by ``key_filter``."""
        manifest = self._contents()
        if partitions is not None:
            manifest = replace(
                manifest,
                layers={name: manifest.layers.get(name, {}) for name in partitions},
            )
        return manifest.read(self._spark, self._path, key_filter)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> Layer:
        """Upsert ``changes``, which must have one row per key unless the table has ordering columns.

        Merging is idempotent. A table without a key appends rows and detects replays by ``batch_id``: a batch merged
        twice in a row, such as after a stream restart, replaces its previous attempt.
        """
        manifest = self._contents()
        if batch_id is not None and batch_id == manifest.batch_id:
            previous_version = posixpath.basename(
                current_version(self._spark, self._path)
            )
            manifest = _drop_layers(
                manifest, dict.fromkeys(manifest.layers, [previous_version])
            )
        else:
            manifest = self._compacted(manifest)
        df = (
            get_latest_records(changes, manifest.key, manifest.order)
            if manifest.order
            else changes
        )
        layer_manifest = self._publish(df, replace(manifest, batch_id=batch_id))
        overlaps = any(map(manifest.layers.get, layer_manifest.layers))
        return Layer(
            layer_manifest.read(self._spark, self._path),
            list(layer_manifest.layers),
            overlaps,
        )

    def _compacted(self, manifest: TableManifest) -> TableManifest:
        to_compact = {
            name: layers
            for name, versions in manifest.layers.items()
            if (layers := _select_layers_to_compact(versions))
        }
        if not to_compact:
            return manifest
        df = replace(manifest, layers=to_compact).read(self._spark, self._path)
        self._publish(df, replace(_drop_layers(manifest, to_compact), batch_id=None))
        return self._contents()

    def _publish(self, df: DataFrame, base: TableManifest) -> TableManifest:
        """Commit ``df`` as a new layer on top of ``base`` and return a manifest containing only that layer."""
        partition_name = self._partition_name
        referenced_versions = set().union(*self._contents().layers.values())
        with new_version(self._spark, self._path) as version_path:
            version = posixpath.basename(version_path)
            # Sorting by key lets readers skip most files when filtering on a key range.
            output_df = df.withColumn(partition_name, self._partition)
            if base.key:
                output_df = output_df.hint(
                    "rebalance", partition_name
                ).sortWithinPartitions(partition_name, *base.key)
            output_df.write.partitionBy(partition_name).parquet(version_path)
            new_layers = {
                partition: {
                    version: files.folder_size(
                        self._spark, files.spark_path(version_path, partition)
                    )
                }
                for partition in files.list_child_names(
                    self._spark, version_path, f"{partition_name}=*"
                )
            }
            layers = base.layers | {
                name: base.layers.get(name, {}) | new_layers[name]
                for name in new_layers
            }
            manifest_json = json.dumps(asdict(replace(base, layers=layers)))
            files.write_bytes(
                self._spark,
                files.spark_path(version_path, MANIFEST_FILE),
                manifest_json.encode(),
            )
        # Delete only versions written by this instance, and only once the previous snapshot no longer references them.
        for stale_version in self._own_versions - referenced_versions:
            files.remove_own_folder(
                self._spark, files.spark_path(self._path, stale_version)
            )
        self._own_versions = self._own_versions & referenced_versions | {version}
        return replace(base, layers=new_layers)

    def _contents(self) -> TableManifest:
        manifest = TableManifest.of(self._spark, self._path)
        if manifest is None and current_version(self._spark, self._path):
            raise ValueError(
                f"{self._path} holds another kind of output; merge its rows into a new table"
            )
        manifest = (
            replace(manifest, schema=self._empty.schema) if manifest else self._empty
        )
        if mismatched_columns := {
            name.partition("=")[0] for name in manifest.layers
        } - {self._partition_name}:
            raise ValueError(
                f"The table {self._path} is partitioned by {mismatched_columns.pop()}, not by {self._partition_name}"
            )
        return manifest


def batch_log(spark: SparkSession, path: str, schema: StructType) -> MergedTable:
    """Return an append-only table that stores each micro-batch of a stream exactly once."""
    return MergedTable(spark, path, schema, "log", F.lit(0))


def _drop_layers(
    manifest: TableManifest, layers_to_drop: dict[str, Iterable[str]]
) -> TableManifest:
    layers = {
        name: {
            version: size
            for version, size in versions.items()
            if version not in layers_to_drop.get(name, ())
        }
        for name, versions in manifest.layers.items()
    }
    return replace(manifest, layers=layers)


def _select_layers_to_compact(layer_sizes: dict[str, int]) -> dict[str, int]:
    """Return the longest run of most recent layers that is eligible for compaction."""
    layers = list(layer_sizes.items())
    for start in range(len(layers) - _COMPACTION_THRESHOLD + 1):
        if layers[start][1] <= sum(size for _, size in layers[start + 1 :]):
            return dict(layers[start:])
    return {}
