"""Stream lookups against a large static table without rescanning it in every micro-batch."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.filesystem import Folder
from tillroll.session import Settings, get_unset_defaults
from tillroll.sources.stores import PRE_STREAM_BATCH_ID, append_batch, batch_folder
from tillroll.sources.streams import read_table_stream
from tillroll.streaming.run import OutputTable, StreamRun

# Limit the rows per task because the first batch sorts the table while loading it into the state store.
_ROWS_PER_PARTITION = 500_000
# Keep write buffers small: a large table has many partitions, each with its own off-heap buffer.
_STATE_SETTINGS = {"spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": 8}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Lookup:
    """A static lookup table with one row per ``key``, materialized on a job's first run.

    The table is loaded into the state store once, with the first micro-batch. Later batches access only
    the entries for their own keys, so their cost is independent of table size. The number of state
    partitions is raised above the run's setting if the table size requires it.
    """

    name: str
    columns: str
    key: str

    def fix(
        self, spark: SparkSession, run: StreamRun, build_lookup: Callable[[], DataFrame]
    ) -> DataFrame:
        """Materialize ``build_lookup()`` unless an earlier run already did, and return the stored table."""
        if not Folder(spark, self._files(run)).exists():
            lookup_df = build_lookup().to(StructType.fromDDL(self.columns))
            append_batch(
                lookup_df,
                f"{run.folder}/{self.name}",
                PRE_STREAM_BATCH_ID,
                maxRecordsPerFile=_ROWS_PER_PARTITION,
            )
        return spark.read.schema(self.columns).parquet(self._files(run))

    def for_each_batch(
        self,
        stream_df: DataFrame,
        run: StreamRun,
        output: OutputTable,
        handler: Callable[[DataFrame, DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch, the lookup rows matching its keys, and its batch ID."""
        lookup_df = read_table_stream(
            stream_df.sparkSession, self._files(run), StructType.fromDDL(self.columns)
        )
        entries_df = lookup_df.select(self.key, F.struct("*").alias("entry"))
        matched_df = (
            stream_df.select(self.key, F.lit(True).alias("asked"))
            .unionByName(entries_df, allowMissingColumns=True)
            .groupBy(self.key)
            .agg(F.max("entry").alias("entry"), F.bool_or("asked").alias("asked"))
            .filter(F.col("asked") & F.col("entry").isNotNull())
        )
        combined_df = stream_df.select(F.struct("*").alias("row")).unionByName(
            matched_df.select("entry"), allowMissingColumns=True
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            input_df, batch_lookup_df = (
                batch_df.filter(F.col(side).isNotNull()).select(f"{side}.*")
                for side in ("row", "entry")
            )
            handler(input_df, batch_lookup_df, batch_id)

        run = run.with_settings(self._settings(stream_df.sparkSession, run, output))
        return run.for_each_batch(combined_df, output, process_batch, mode="update")

    def _settings(
        self, spark: SparkSession, run: StreamRun, output: OutputTable
    ) -> Settings:
        """Scale state and scan partitions to the table size. After the initial load, the checkpoint pins the count."""
        settings = {**get_unset_defaults(spark, _STATE_SETTINGS), **run.settings}
        if run.has_committed(spark, output):
            return settings
        min_partitions = math.ceil(
            spark.read.schema(self.columns).parquet(self._files(run)).count()
            / _ROWS_PER_PARTITION
        )
        return settings | {
            _SHUFFLE_PARTITIONS_KEY: max(
                min_partitions,
                int(
                    settings.get(
                        _SHUFFLE_PARTITIONS_KEY, spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
                    )
                ),
            ),
            "spark.sql.files.minPartitionNum": max(
                min_partitions, spark.sparkContext.defaultParallelism
            ),
        }

    def _files(self, run: StreamRun) -> str:
        return f"{run.folder}/{self.name}/{batch_folder(PRE_STREAM_BATCH_ID)}"
