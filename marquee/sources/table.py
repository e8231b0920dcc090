"""Parquet tables with atomic replace, append and upsert operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from marquee.operators.joins import semi_join
from marquee.sources.versions import Manifest, Version, VersionedFolder

_DELETED_COLUMN = "_deleted"
_MERGED_AT_ONCE = 8


class Table:
    """A merge-on-read table of versioned folders: a full snapshot followed by append and upsert deltas.

    The cost of a write depends only on the rows written. A write with a ``label`` is committed at most once,
    so a replayed micro-batch or a resumed job never double-counts. Compaction is tiered, merging eight folders
    into one at each level, so a reader opens only a few dozen folders after a million writes.

    ``key`` identifies a row for upserts, and ``partition`` names a low-cardinality partition column, such as
    the day. Readers need neither, as both are stored in the manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition: str | None = None,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self.partition = partition
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._folder.newest() is not None

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._resolve(self._published())

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._write("full", rows, label)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append ``rows`` and return the written rows."""
        return self._write("append", rows, label)

    def upsert(
        self, rows: DataFrame, label: str = "", delete: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return the written rows.

        ``delete`` lists the keys, with their partition values, to delete in the same write. They must not be in ``rows``.
        """
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        if delete is not None:
            rows = rows.unionByName(
                delete.withColumn(_DELETED_COLUMN, lit(True)), allowMissingColumns=True
            )
        return self._write("upsert", rows, label)

    def insert_new(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append one row for each key not yet in the table, and return the inserted rows."""
        new_df = rows.dropDuplicates(self.key).join(
            self.matching(rows, label), self.key, "left_anti"
        )
        return self.append(new_df.select(*rows.columns), label)

    def matching(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Return the stored rows whose keys appear in ``rows``, as they were before the write with ``label``.

        Only the partitions present in ``rows`` are read. If the table has no versions yet, the result is an empty
        DataFrame with the schema of ``rows``.
        """
        committed_version = self._folder.labelled(label) if label else None
        live_versions = self._live(
            committed_version.number - 1 if committed_version else None
        )
        if not live_versions:
            return rows.limit(0)
        stored_df = self._resolve(live_versions)
        if self.partition:
            partition_values = [
                row[0] for row in rows.select(self.partition).distinct().collect()
            ]
            stored_df = stored_df.where(col(self.partition).isin(*partition_values))
        return semi_join(stored_df, rows, self.key)

    def compact(self) -> None:
        """Rewrite the table as a single full snapshot, so readers have no deltas to merge.

        Safe to run concurrently with the table's writer: later writes are applied on top of the snapshot.
        """
        live_versions = self._published()
        if len(live_versions) > 1:
            manifest = self._folder.manifest(live_versions[-1])
            self._folder.restate(
                live_versions,
                "full",
                manifest,
                _make_parquet_writer(
                    self._resolve(live_versions), manifest["partition"]
                ),
            )

    def superseded_folders(self) -> list[str]:
        """Return the folders that are safe to delete. This library never deletes them itself.

        Folders needed to replay the last write are excluded.
        """
        latest_number = self._published()[-1].number
        required_versions = {*self._live(latest_number), *self._live(latest_number - 1)}
        older_versions = [
            version
            for version in self._folder.versions()
            if version.number < latest_number
        ]
        return [
            version.folder
            for version in older_versions
            if version not in required_versions
        ]

    def _live(self, max_version: int | None = None) -> list[Version]:
        """Return the fewest versions that make up the table, oldest first, optionally as of ``max_version``."""
        live_versions = []
        candidates = self._folder.newest_first(max_version)
        while version := next(candidates, None):
            live_versions.append(version)
            if version.kind == "full":
                break
            if version.first < version.number:
                candidates = self._folder.newest_first(version.first - 1)
        return live_versions[::-1]

    def _published(self) -> list[Version]:
        if live_versions := self._live():
            return live_versions
        raise FileNotFoundError(f"no table has been published at {self._folder.path}")

    def _write(self, kind: str, rows: DataFrame, label: str) -> DataFrame:
        manifest = {
            "schema": rows.drop(_DELETED_COLUMN).schema.jsonValue(),
            "key": self.key,
            "partition": self.partition,
        }
        version = self._folder.publish(
            kind, label, manifest, _make_parquet_writer(rows, self.partition)
        )
        if version.number % _MERGED_AT_ONCE == 0:
            self._merge_up_to(version.number, manifest)
        return _drop_deleted_rows(self._scan([version], manifest))

    def _merge_up_to(self, max_version: int, manifest: Manifest) -> None:
        span = _MERGED_AT_ONCE
        while max_version % (span * _MERGED_AT_ONCE) == 0:
            span *= _MERGED_AT_ONCE
        deltas = [
            version
            for version in self._live(max_version)
            if version.kind != "full" and version.first > max_version - span
        ]
        if len(deltas) > 1:
            kind = (
                "append"
                if all(version.kind == "append" for version in deltas)
                else "upsert"
            )
            merged_df = self._scan(deltas, manifest)
            merged_df = (
                merged_df.drop("version")
                if kind == "append"
                else _get_latest_records(merged_df, manifest)
            )
            self._folder.restate(
                deltas, kind, manifest, _make_parquet_writer(merged_df, self.partition)
            )

    def _scan(self, versions: Sequence[Version], manifest: Manifest) -> DataFrame:
        schema = (
            StructType.fromJson(manifest["schema"])
            .add(_DELETED_COLUMN, "boolean")
            .add("version", "string")
        )
        reader = self.spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*[version.folder for version in versions]).select(
            *schema.names
        )

    def _resolve(self, live_versions: Sequence[Version]) -> DataFrame:
        manifest = self._folder.manifest(live_versions[-1])
        base_version, *deltas = live_versions
        appends = list(takewhile(lambda version: version.kind == "append", deltas))
        base_df = _drop_deleted_rows(self._scan([base_version, *appends], manifest))
        if len(appends) == len(deltas):
            return base_df
        changes_df = self._scan(deltas[len(appends) :], manifest)
        key_columns = _get_key_columns(base_df, manifest)
        unchanged_df = base_df.join(
            changes_df.select(*key_columns), key_columns, "left_anti"
        )
        return unchanged_df.unionByName(
            _drop_deleted_rows(_get_latest_records(changes_df, manifest))
        ).select(*base_df.columns)


def _get_key_columns(rows: DataFrame, manifest: Manifest) -> list[str]:
    """Return the key columns plus the partition column, which lets partition filters be pushed down to every scan."""
    return [
        name
        for name in rows.columns
        if name in manifest["key"] or name == manifest["partition"]
    ]


def _get_latest_records(changes_df: DataFrame, manifest: Manifest) -> DataFrame:
    key_columns = _get_key_columns(changes_df, manifest)
    values = struct(*changes_df.drop(*key_columns, "version").columns)
    return (
        changes_df.groupBy(*key_columns)
        .agg(max_by(values, "version").alias("row"))
        .select(*key_columns, "row.*")
    )


def _drop_deleted_rows(rows: DataFrame) -> DataFrame:
    return rows.where(col(_DELETED_COLUMN).isNull()).drop(_DELETED_COLUMN, "version")


def _make_parquet_writer(
    rows: DataFrame, partition: str | None
) -> Callable[[str], None]:
    if partition is None:
        return rows.write.parquet
    # Rebalance to keep the file count per partition low while still splitting large partitions across tasks.
    return rows.hint("rebalance", partition).write.partitionBy(partition).parquet
