"""Sharded Parquet storage for a corpus, with resharding by minimum-cost flow.

Documents are bucketed by text hash, and large buckets are split into blocks by id hash. Resharding selects the
blocks to move and rewrites only the files that contain them. A manifest lists the files of each version, and
publishing it commits that version. Files are never modified or deleted.
"""

import json
from collections.abc import Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.filesystem import Folder
from tillroll.llm.columns import null_to_empty, pack_into_struct, unique_column_name
from tillroll.llm.transfers import Block, MoveCost, plan_transfers
from tillroll.operators.keys import MAX_BROADCAST_ROWS

# Metadata stored with the documents: three partition columns, and a struct with the block key and document size.
_FILE_KEY_COLUMNS = ["shard_batch", "shard", "shard_part"]
_BLOCK_COLUMN = "shard_block"
_MIN_FILES_PER_SHARD = 8


def stored_size(text: Column | str) -> Column:
    """Return a document's size in a shard: its UTF-8 byte length (0 for null) plus one terminator byte."""
    return F.octet_length(null_to_empty(text)).cast("long") + 1


class ShardedCorpus:
    """A sharded corpus stored in a directory. Concurrent writers are not supported.

    All rows are kept, including duplicates and null ids. Identical texts are co-located unless they must be split
    to fill a shard; null is treated as empty text. Only rows with the same text and id are never split. The
    layout is deterministic for the same rows. ``shard``, ``slot`` and ``shard_*`` overwrite same-named input columns.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def create(
        self,
        docs: DataFrame,
        shards: int,
        buckets_per_shard: int = 512,
        file_bytes: int = 256 << 20,
    ) -> None:
        """Write the initial version, assigning the same number of buckets to each shard."""
        if self._versions():
            raise FileExistsError(f"{self._folder.path} already holds a corpus")
        docs = docs.drop(*_FILE_KEY_COLUMNS, _BLOCK_COLUMN, "slot")
        bucket = F.pmod(
            F.xxhash64(null_to_empty("text")), F.lit(shards * buckets_per_shard)
        )
        bucket_sizes = docs.groupBy(bucket.alias("bucket")).agg(
            F.sum(stored_size("text")).alias("size")
        )
        buckets = bucket_sizes.toArrow().sort_by("bucket")
        sizes = buckets["size"].to_numpy()
        file_bytes = min(
            file_bytes, int(sizes.sum()) // (shards * _MIN_FILES_PER_SHARD) + 1
        )
        block_bytes = min(
            file_bytes, 2 * int(sizes.sum()) // (shards * buckets_per_shard) + 1
        )
        offsets = np.cumsum(sizes) - sizes
        piece_counts = -(-sizes // block_bytes)

        layout_col = unique_column_name(docs, "layout")
        lookup = self._lookup(
            layout_col,
            bucket=buckets["bucket"],
            size=sizes,
            offset=offsets,
            pieces=piece_counts,
        )
        layout = F.col(layout_col)
        piece = F.pmod(F.xxhash64("doc_id"), layout.pieces)
        columns = {
            _BLOCK_COLUMN: F.struct(
                layout.bucket.alias("bucket"),
                piece.alias("piece"),
                stored_size("text").alias("size"),
            ),
            "shard": F.floor(layout.bucket / buckets_per_shard).cast("int"),
            "shard_part": F.floor(
                (layout.offset + piece / layout.pieces * layout["size"]) / file_bytes
            ).cast("int"),
        }
        sharded_docs = (
            docs.join(lookup, bucket == layout.bucket)
            .withColumns(columns)
            .drop(layout_col)
        )
        self._commit(sharded_docs, [])

    def reshard(self, weights: Sequence[float], cost: MoveCost | None = None) -> int:
        """Rebalance shard sizes in proportion to ``weights``, one per target shard, and return the bytes moved.

        Target sizes are met to within about 1% or one document, whichever is larger.
        """
        schema, files = self._manifest()
        block = F.col(_BLOCK_COLUMN)
        block_sizes = (
            self._rows(schema, files)
            .groupBy(*_FILE_KEY_COLUMNS, block.bucket, block.piece)
            .agg(F.sum(block["size"]))
        )
        file_by_block = {
            Block(shard, *rest): (batch, shard, part)
            for batch, shard, part, *rest in block_sizes.collect()
        }
        moves = plan_transfers(list(file_by_block), weights, cost)
        if not moves:
            return 0

        affected_files = {file_by_block[moved_block] for moved_block in moves}
        df = self._rows(
            schema, [file for file in files if tuple(file[:-1]) in affected_files]
        )
        move_col = unique_column_name(df, "move")
        _, buckets, pieces, sizes = zip(*moves)
        targets = self._lookup(
            move_col, bucket=buckets, piece=pieces, shard=list(moves.values())
        )
        move = F.col(move_col)
        joined = df.join(
            targets, [block.bucket == move.bucket, block.piece == move.piece], "left"
        )
        resharded = joined.withColumn(
            "shard", F.coalesce(move.shard.cast("int"), "shard")
        ).drop(move_col)
        self._commit(
            resharded,
            [file for file in files if tuple(file[:-1]) not in affected_files],
        )
        return sum(sizes)

    def read(self) -> DataFrame:
        """Read the documents with their ``shard`` and ``slot`` (contiguous from 0 per shard), without a shuffle."""
        schema, files = self._manifest()
        batches, shards, parts, row_counts = (
            np.array(files, np.int64).reshape(-1, len(_FILE_KEY_COLUMNS) + 1).T
        )
        row_offsets = np.cumsum(row_counts) - row_counts
        first_slots = row_offsets - row_offsets[np.searchsorted(shards, shards)]

        df = self._rows(schema, files)
        df = df.withColumn(
            "slot", df.metadataColumn("_metadata").row_index if files else F.lit(0)
        )
        offset_col = unique_column_name(df, "start")
        file_offsets = self._lookup(
            offset_col,
            shard_batch=batches,
            shard=shards,
            shard_part=parts,
            slot=first_slots,
        )
        joined = df.join(
            file_offsets,
            [F.col(key) == F.col(offset_col)[key] for key in _FILE_KEY_COLUMNS],
        )
        indexed = joined.withColumn("slot", F.col(offset_col).slot + F.col("slot"))
        return indexed.drop(offset_col, _BLOCK_COLUMN, "shard_batch", "shard_part")

    def folders(self) -> list[str]:
        """List the current version's partition directories in shard and slot order. Each holds one Parquet file."""
        return self._paths(self._manifest()[1])

    def _commit(self, df: DataFrame, unchanged_files: list[list[int]]) -> None:
        """Write ``df`` under a new batch id, then publish a manifest listing the new and unchanged files."""
        batch_id = uuid4().int >> 65
        path = f"{self._folder.path}/data/shard_batch={batch_id}"
        block = F.col(_BLOCK_COLUMN)
        partition_cols = _FILE_KEY_COLUMNS[1:]
        df = df.drop("shard_batch")
        ordered = df.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, block.bucket, block.piece, "doc_id"
        )
        ordered.write.partitionBy(*partition_cols).options(
            maxRecordsPerFile=0, compression="zstd"
        ).parquet(path)

        row_counts = (
            self._spark.read.schema(df.schema)
            .parquet(path)
            .groupBy(*partition_cols)
            .count()
        )
        files = unchanged_files + [[batch_id, *file] for file in row_counts.collect()]
        manifest = {
            "schema": df.schema.jsonValue(),
            "files": sorted(files, key=lambda file: file[1:3]),
        }
        self._folder.publish_text(
            f"manifests/{len(self._versions()):08d}.json", json.dumps(manifest)
        )

    def _versions(self) -> list[str]:
        return self._folder.names("manifests")

    def _manifest(self) -> tuple[StructType, list[list[int]]]:
        """Load the schema and file entries (batch, shard, part, row count) from the latest manifest."""
        if not (versions := self._versions()):
            raise FileNotFoundError(f"{self._folder.path} holds no corpus")
        manifest = json.loads(self._folder.read_text(f"manifests/{versions[-1]}"))
        return (
            StructType.fromJson(manifest["schema"]).add("shard_batch", "long"),
            manifest["files"],
        )

    def _paths(self, files: list[list[int]]) -> list[str]:
        return [
            "/".join(
                [
                    self._folder.path,
                    "data",
                    *map("{}={}".format, _FILE_KEY_COLUMNS, file),
                ]
            )
            for file in files
        ]

    def _rows(self, schema: StructType, files: list[list[int]]) -> DataFrame:
        if not files:
            return self._spark.createDataFrame([], schema)
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._folder.path}/data"
        )
        return reader.parquet(*self._paths(files))

    def _lookup(self, struct_col: str, **columns: Sequence[int]) -> DataFrame:
        """Build a lookup table of integer columns packed into one struct, and broadcast it if small enough."""
        table = pa.table(
            {column: np.asarray(values, np.int64) for column, values in columns.items()}
        )
        df = pack_into_struct(self._spark.createDataFrame(table), struct_col)
        return F.broadcast(df) if table.num_rows <= MAX_BROADCAST_ROWS else df
