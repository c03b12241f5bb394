"""Tables written in numbered batches, used for the login log, streams and incremental loads.

Each batch is committed atomically as one folder, and a batch ID is written only once. Writes are therefore
idempotent: retrying a batch after a failure neither loses nor duplicates rows.

A table may be partitioned, for example by day or ID range (the API calls partitions "segments"). A batch appends to
or overwrites some partitions, then writes an index of each partition's current folders. Reading a few partitions
opens only their files, regardless of the length of the table's history. Replaced folders are not deleted;
:meth:`AppendTable.superseded` lists them.
"""

import json
import math
from collections.abc import Collection, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    substring_index,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gatebook.functions.times import truncate_to_date, truncate_to_week
from gatebook.plans.frames import create_empty_df
from gatebook.session import overriding
from gatebook.sources.files import DATE_PARTITION_COLUMN, write_partitioned
from gatebook.sources.folders import Folder

BATCH_COLUMN = "batch"
CHANGE_COLUMN = "change"
UNPARTITIONED = ""
TARGET_FILE_BYTES = 128 << 20

# ID ranges wrap around at this limit, which bounds the partition count for any input IDs.
MAX_ID_RANGES = 4096
ACCOUNT_RANGE_BITS = 18
LOG_RANGE_BITS = 24

_INDEX_FILE = "_index.json"

PartitionIndex = dict[str, list[str]]


class PartitionSpec(NamedTuple):
    """A partition column's ``name`` and the expression that computes its ``value``."""

    name: str
    value: Column


def partition_by_day(column: str = "attempted_at") -> PartitionSpec:
    """Partition by the date of ``column``."""
    return PartitionSpec(DATE_PARTITION_COLUMN, truncate_to_date(column))


def partition_by_week(column: str) -> PartitionSpec:
    """Partition by the week of ``column``, using Monday's date as the partition value."""
    return PartitionSpec("week", truncate_to_week(column))


def partition_by_id_range(column: str, bits: int) -> PartitionSpec:
    """Partition by ranges of ``2 ** bits`` consecutive values of ``column``."""
    return PartitionSpec(
        "id_range", pmod(shiftright(zeroifnull(column), bits), lit(MAX_ID_RANGES))
    )


class AppendTable:
    """A table whose rows are immutable, unless a batch overwrites their entire partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_spec: PartitionSpec | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, str(path))
        self.schema = StructType.fromDDL(schema)
        self._segments = partition_spec

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            batch_id
            for batch_id, compaction_id in self._versions()
            if not compaction_id
        ]

    def has(self, batch_id: int) -> bool:
        return (self.folder / _version_name(batch_id)).exists()

    def segments(self) -> list[str]:
        """Return the partitions that contain rows."""
        return sorted(self._index())

    def segments_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        return [
            row[0]
            for row in df.select(self._segments.value.cast("string"))
            .distinct()
            .collect()
        ]

    def read(
        self, before: int | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before batch ``before`` or pruned to the partitions in ``only``."""
        return self._current(self._scan(_filter_index(self._index(before), only)))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._read([self.folder / _version_name(batch_id)], self.folder).drop(
            BATCH_COLUMN
        )

    def write(
        self, df: DataFrame, batch_id: int, replacing: Collection[str] = ()
    ) -> None:
        """Write ``df`` as a batch, overwriting the partitions in ``replacing``. No-op if ``batch_id`` exists."""
        if self.has(batch_id):
            return
        index = self._index(batch_id)
        with self.folder.publishing(_version_name(batch_id)) as staging:
            if self._segments:
                write_partitioned(
                    self._with_segment(df), self._segments.name, staging.path
                )
            else:
                df.select(self.schema.names).write.parquet(staging.path)
            self._write_index(
                staging,
                _version_name(batch_id),
                _filter_index(index, index.keys() - set(replacing)),
            )

    def file_sizes(self) -> DataFrame:
        """Return ``(segment, files, bytes)`` for the current data files, using only the file listing."""
        folders = self._folders(self._index())
        if not folders:
            return create_empty_df(
                self.spark,
                StructType.fromDDL("segment string, files bigint, bytes bigint"),
            )
        files_df = self._load(
            self.spark.read.format("binaryFile"), folders, self.folder
        )
        return files_df.groupBy(self._segment_text().alias("segment")).agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact the partitions that have more files than their size requires, and return their values.

        The new files are committed only after they are read back and their checksum matches the original data.
        A batch written concurrently builds on the old files, so no data is lost.
        """
        versions = self._versions()
        index = self._index(before=versions[-1][0] + 1) if versions else {}
        target_file_counts = {
            partition: math.ceil(size_bytes / target_bytes)
            for partition, num_files, size_bytes in self.file_sizes().collect()
            if num_files > math.ceil(size_bytes / target_bytes)
            and not all("." in name for name in index.get(partition, []))
        }
        if not target_file_counts:
            return []
        name = _version_name(versions[-1][0], versions[-1][1] + 1)
        df = self._current(self._scan(_filter_index(index, target_file_counts)))
        with self.folder.publishing(name) as staging:
            writer = self._dealt_into_files(
                self._with_segment(df), target_file_counts
            ).write
            (
                writer.partitionBy(self._segments.name) if self._segments else writer
            ).parquet(staging.path)
            if _compute_checksum(
                self._read([staging], staging).drop(BATCH_COLUMN)
            ) != _compute_checksum(df):
                raise OSError(
                    f"the compacted files in {staging.path} differ from those they should replace"
                )
            self._write_index(
                staging,
                name,
                _filter_index(index, index.keys() - target_file_counts.keys()),
            )
        return sorted(target_file_counts)

    def superseded(self) -> list[str]:
        """Return the data folders the table no longer references. Deleting them is left to the operator."""
        full_index: PartitionIndex = {}
        for name in (_version_name(*version) for version in self._versions()):
            for partition in self._segments_in(self.folder / name):
                full_index.setdefault(partition, []).append(name)
        current_paths = {folder.path for folder in self._folders(self._index())}
        return sorted(
            {folder.path for folder in self._folders(full_index)} - current_paths
        )

    def _current(self, history_df: DataFrame) -> DataFrame:
        return history_df.drop(BATCH_COLUMN)

    def _versions(self) -> list[tuple[int, int]]:
        """Return sorted versions: ``(batch_id, 0)`` for a batch and ``(batch_id, n)`` for the nth compaction after it."""
        version_parts = (
            name.partition("=")[2].partition(".")
            for name in self.folder.names(f"{BATCH_COLUMN}=*")
        )
        return sorted(
            (int(batch_id), int(compaction_id or 0))
            for batch_id, _, compaction_id in version_parts
        )

    def _index(self, before: int | None = None) -> PartitionIndex:
        prior_versions = [
            version
            for version in self._versions()
            if before is None or version[0] < before
        ]
        return (
            json.loads(
                (self.folder / _version_name(*prior_versions[-1])).read_note(
                    _INDEX_FILE
                )
            )
            if prior_versions
            else {}
        )

    def _write_index(
        self, staging: Folder, name: str, retained_index: PartitionIndex
    ) -> None:
        updates = {
            partition: [*retained_index.get(partition, []), name]
            for partition in self._segments_in(staging)
        }
        staging.write_note(_INDEX_FILE, json.dumps(retained_index | updates))

    def _segments_in(self, version_folder: Folder) -> list[str]:
        if not self._segments:
            return [UNPARTITIONED]
        return [
            name.partition("=")[2]
            for name in version_folder.names(f"{self._segments.name}=*")
        ]

    def _folders(self, index: PartitionIndex) -> list[Folder]:
        return [
            self.folder
            / (f"{name}/{self._segments.name}={partition}" if self._segments else name)
            for partition, names in index.items()
            for name in names
        ]

    def _scan(self, index: PartitionIndex) -> DataFrame:
        return self._read(self._folders(index), self.folder)

    def _read(self, folders: Sequence[Folder], base_folder: Folder) -> DataFrame:
        schema = StructType(list(self.schema)).add(BATCH_COLUMN, "string")
        if not folders:
            return create_empty_df(self.spark, schema)
        return self._load(
            self.spark.read.format("parquet").schema(schema), folders, base_folder
        ).select(schema.names)

    def _load(
        self, reader: DataFrameReader, folders: Sequence[Folder], base_folder: Folder
    ) -> DataFrame:
        # Cap listing parallelism; by default Spark would launch one task per folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with overriding(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return reader.option("basePath", base_folder.path).load(
                [folder.path for folder in folders]
            )

    def _with_segment(self, df: DataFrame) -> DataFrame:
        projected_df = df.select(self.schema.names)
        return (
            projected_df.withColumn(*self._segments) if self._segments else projected_df
        )

    def _segment_text(self) -> Column:
        return (
            col(self._segments.name).cast("string")
            if self._segments
            else lit(UNPARTITIONED)
        )

    def _dealt_into_files(
        self, df: DataFrame, file_counts: dict[str, int]
    ) -> DataFrame:
        """Repartition ``df`` so each table partition is spread evenly over one task per target file."""

        def lookup_by_partition(mapping: dict[str, int]) -> Column:
            return from_json(lit(json.dumps(mapping)), "map<string, int>")[
                self._segment_text()
            ]

        task_offsets = dict(
            zip(file_counts, accumulate(file_counts.values(), initial=0))
        )
        num_tasks = (
            sum(file_counts.values())
            - len(file_counts)
            + self.spark.sparkContext.defaultParallelism
        )
        return df.repartitionById(
            num_tasks,
            lookup_by_partition(task_offsets)
            + pmod(F.hash(*self.schema.names), lookup_by_partition(file_counts)),
        )


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key. A batch holds only changed rows, and its keys must be unique.

    Reads return each key's latest version, ordered by the ``newest`` columns or, by default, by batch ID. Compaction
    keeps only that version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._keys = keys
        self._version = (
            struct(*newest)
            if newest
            else substring_index(BATCH_COLUMN, ".", 1).cast("long")
        )

    def _current(self, history_df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, self._version).alias(name)
            for name in self.schema.names
            if name not in self._keys
        ]
        return (
            history_df.groupBy(*self._keys)
            .agg(*latest_values)
            .select(self.schema.names)
        )


class ChangelogTable(AppendTable):
    """A changelog of results that late data can revise. ``change`` is 1 for an insert and -1 for a retraction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_spec: PartitionSpec | None = None,
    ):
        super().__init__(
            spark, path, f"{schema}, {CHANGE_COLUMN} bigint", partition_spec
        )
        self._columns = self.schema.names[:-1]

    def results(
        self, before: int | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        """Return the rows that remain after applying retractions."""
        return self.read(before, only).drop(CHANGE_COLUMN)

    def revise(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the existing rows ``old_df`` with ``new_df``, writing only the delta."""
        signed_dfs = [
            df.select(*self._columns, lit(sign).alias(CHANGE_COLUMN))
            for df, sign in ((old_df, -1), (new_df, 1))
        ]
        self.write(self._current(signed_dfs[0].union(signed_dfs[1])), batch_id)

    def _current(self, history_df: DataFrame) -> DataFrame:
        return (
            history_df.groupBy(self._columns)
            .agg(F.sum(CHANGE_COLUMN).alias(CHANGE_COLUMN))
            .filter(col(CHANGE_COLUMN) != 0)
        )


def _version_name(batch_id: int, compaction_id: int = 0) -> str:
    return (
        f"{BATCH_COLUMN}={batch_id}.{compaction_id}"
        if compaction_id
        else f"{BATCH_COLUMN}={batch_id}"
    )


def _filter_index(
    index: PartitionIndex, partitions: Collection[str] | None
) -> PartitionIndex:
    return (
        index
        if partitions is None
        else {
            partition: index[partition]
            for partition in sorted(index.keys() & set(partitions))
        }
    )


def _compute_checksum(df: DataFrame) -> tuple:
    return tuple(
        df.agg(count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    )
