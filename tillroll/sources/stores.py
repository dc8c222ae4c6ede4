"""Parquet tables with atomic commits, so an interrupted job can be rerun safely.

Data is always written to a new folder and then committed with an atomic rename, the same guarantee
that Spark's streaming checkpoints rely on. Readers never see partial writes and nothing is deleted.
Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.filesystem import Folder
from tillroll.operators.keys import Prefilter, join_null_safe, build_key_prefilter
from tillroll.operators.ordering import first_per_group

# Batch ID for the initial load, written before the stream starts.
PRE_STREAM_BATCH_ID = -1


def read_folders(
    spark: SparkSession, schema: StructType, folders: Iterable[str]
) -> DataFrame:
    """Read zero or more Parquet folders with the given schema."""
    return spark.read.schema(schema).parquet(*folders)


def batch_folder(batch_id: int) -> str:
    """Return the partition folder name for a batch in an append-only table."""
    return f"batch_id={batch_id}"


def append_batch(
    df: DataFrame, path: str, batch_id: int, **write_options: str | int
) -> str:
    """Idempotently write a micro-batch to an append-only table and return the batch's path."""
    table_folder = Folder(df.sparkSession, path)
    batch_name = batch_folder(batch_id)
    if not table_folder.exists(batch_name):
        staging_name = f"_draft-{uuid4().hex}"
        df.write.options(**write_options).parquet(f"{path}/{staging_name}")
        table_folder.move(staging_name, batch_name)
    return f"{path}/{batch_name}"


@dataclass(frozen=True)
class Version:
    """A table snapshot that maps each part to its folder. Version 0 means nothing has been committed."""

    number: int = 0
    parts: Mapping[str, str] = field(default_factory=dict)


class VersionedTable:
    """A table whose contents are defined by the latest manifest in ``_versions``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._folder = Folder(spark, path)

    def version(self) -> Version:
        """Return the latest version. Numbers are contiguous, so exponential search avoids a full listing."""
        number, step = 0, 1
        while step:
            if self._folder.exists(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return (
            Version(**json.loads(self._folder.read_text(_version_file(number))))
            if number
            else Version()
        )

    def unused_folders(self) -> list[str]:
        """List data folders left over from older versions or failed runs, for a retention job to clean up."""
        referenced = self.version().parts.values()
        unused = []
        for data_folder in (f"data/{name}" for name in self._folder.names("data")):
            parts = [
                f"{data_folder}/{name}"
                for name in self._folder.names(data_folder)
                if name.startswith("part=")
            ]
            unused += [
                f"{self.path}/{folder}"
                for folder in parts or [data_folder]
                if folder not in referenced
            ]
        return unused

    def _read(
        self, folders: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        return read_folders(
            self.spark,
            schema or self.schema,
            (f"{self.path}/{name}" for name in folders),
        )

    def _commit(self, base: Version, parts: Mapping[str, str]) -> None:
        """Commit the version after ``base``. Fails if another writer has already committed it."""
        version = Version(base.number + 1, parts)
        self._folder.publish_text(
            _version_file(version.number), json.dumps(asdict(version), indent=1)
        )


class PartitionedTable(VersionedTable):
    """A table with named partitions, such as months. Any set of partitions can be overwritten atomically."""

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) at the given version (default: latest)."""
        folders = (version or self.version()).parts
        return self._read(
            folder
            for name, folder in folders.items()
            if partitions is None or name in partitions
        )

    def replace(
        self,
        df: DataFrame,
        part: Column,
        only: Collection[str] | None = None,
        check: Callable[[DataFrame], None] | None = None,
        base: Version | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table, or just the partitions in ``only``, with ``df``. Other partitions keep their files.

        ``part`` is the partition expression and must not be null. An overwritten partition with no new rows is dropped.
        ``check`` validates the written data and can raise to abort the commit. ``base`` is
        the version that ``df`` was derived from. Set ``arranged`` to skip the shuffle when ``df`` is already
        evenly distributed and each Spark partition covers only a few table partitions.
        """
        base = base or self.version()
        folder = _new_data_folder()
        df = df.select(*self.schema.names, part.alias("part"))
        if not arranged:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.hint("rebalance", "part")
        df.write.parquet(f"{self.path}/{folder}", partitionBy="part")
        written = {
            unquote(name.removeprefix("part=")): f"{folder}/{name}"
            for name in self._folder.names(folder)
            if name.startswith("part=")
        }
        if check:
            check(self._read(written.values()))
        retained = (
            {}
            if only is None
            else {name: path for name, path in base.parts.items() if name not in only}
        )
        if retained.keys() & written.keys():
            raise ValueError(
                f"rows belong to parts that were to stay: {sorted(retained.keys() & written.keys())}"
            )
        self._commit(base, retained | written)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, updated by streaming micro-batches.

    Each batch writes only its changed rows as a delta, and reads merge the deltas with the base data. The
    parts are compacted once there are more than ``fold_after``. Rows that fail the SQL predicate ``alive``
    are treated as deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        alive: str = "true",
        fold_after: int = 100,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self._alive = alive
        self._fold_after = fold_after

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding deleted rows."""
        return self._overlay(list(self.version().parts.values())).filter(self._alive)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys. A small key set prefilters each part before any shuffle."""
        candidates_df = self._overlay(
            list(self.version().parts.values()), build_key_prefilter(keys_df, self.key)
        )
        return join_null_safe(
            candidates_df.filter(self._alive), keys_df, self.key, "left_semi"
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, e.g. when a stream replays it after a failure."""
        latest_id = max(map(int, self.version().parts), default=None)
        if latest_id is not None and PRE_STREAM_BATCH_ID < batch_id < latest_id:
            raise ValueError(
                f"{self.path} is at batch {latest_id}, ahead of the checkpoint that sent {batch_id}"
            )
        return latest_id is not None and batch_id <= latest_id

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have at most one row per key. Replaying a batch is a no-op."""
        if self.has_batch(batch_id):
            return
        base = self.version()
        parts = {**base.parts, str(batch_id): self._write(df, batch_id)}
        self._commit(
            base,
            self._folded(parts, batch_id) if len(parts) > self._fold_after else parts,
        )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df``. Replaying a batch is a no-op."""
        if not self.has_batch(batch_id):
            self._commit(self.version(), {str(batch_id): self._write(df, batch_id)})

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Increment the stored measures for each key. Replaying a batch is a no-op."""
        measures = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        combined_df = self.lookup(increments_df).unionByName(increments_df)
        self.upsert(combined_df.groupBy(*self.key).agg(*measures), batch_id)

    def _folded(self, parts: Mapping[str, str], batch_id: int) -> dict[str, str]:
        """Compact the parts into one, skipping the oldest if it has more rows than all the others combined."""
        oldest, *newer = parts
        if (
            self._read([parts[oldest]]).count()
            > self._read(parts[name] for name in newer).count()
        ):
            retained, to_compact = {oldest: parts[oldest]}, newer
        else:
            retained, to_compact = {}, list(parts)
        return retained | {
            str(batch_id): self._write(
                self._overlay([parts[name] for name in to_compact]), batch_id
            )
        }

    def _write(self, df: DataFrame, batch_id: int) -> str:
        folder = _new_data_folder()
        df.to(self.schema).withColumn(
            "_batch", F.lit(batch_id).cast("bigint")
        ).write.parquet(f"{self.path}/{folder}")
        return folder

    def _overlay(
        self, folders: Sequence[str], prefilter: Prefilter = lambda df: df
    ) -> DataFrame:
        df = prefilter(self._read(folders[:1]))
        if len(folders) > 1:
            deltas_df = prefilter(
                self._read(
                    folders[1:],
                    StructType([*self.schema, StructField("_batch", LongType())]),
                )
            )
            latest_df = first_per_group(deltas_df, self.key, [F.desc("_batch")]).drop(
                "_batch"
            )
            df = join_null_safe(df, deltas_df, self.key, "left_anti").unionByName(
                latest_df
            )
        return df


def _version_file(number: int) -> str:
    return f"_versions/{number:012}.json"


def _new_data_folder() -> str:
    return f"data/{uuid4().hex}"
