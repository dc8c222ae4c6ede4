"""Shared utilities for streaming jobs: triggers, watermarks, checkpoints and exactly-once output."""

import json
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.filesystem import Folder
from tillroll.session import (
    STREAM_SETTINGS,
    Settings,
    changed_settings,
    get_unset_defaults,
)
from tillroll.sources.stores import KeyedTable, append_batch, read_folders
from tillroll.workspace import cached

LIVE_TRIGGER_SECONDS = 5

_POLL_SECONDS = 0.02
# Spark's watermark starts at the Unix epoch and drops earlier rows, so event times are shifted forward. The offset
# is a whole number of weeks to keep windows aligned, and is large enough to move year 1 past the epoch.
_EVENT_TIME_OFFSET_SECONDS = 105_000 * 7 * 86_400
# End-of-feed sentinel timestamp, later than any four-digit year.
_END_OF_TIME_SECONDS = 1_000_000_000_000

Queries = StreamingQuery | Sequence[StreamingQuery]


@dataclass(frozen=True)
class OutputTable:
    """An output table in a job's folder. Rows are appended, or upserted if the table has a ``key``."""

    name: str
    columns: str
    key: tuple[str, ...] = ()
    alive: str = "true"

    def path(self, folder: str) -> str:
        """Return the table's path within a job's folder."""
        return f"{folder}/{self.name}"

    def keyed_table(self, spark: SparkSession, folder: str) -> KeyedTable:
        """Return the table as a :class:`KeyedTable` for upserts."""
        return KeyedTable(
            spark,
            self.path(folder),
            StructType.fromDDL(self.columns),
            self.key,
            self.alive,
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the rows that the job has written so far."""
        if self.key:
            return self.keyed_table(spark, folder).read()
        schema = StructType.fromDDL(self.columns)
        paths = [self.path(folder)] if Folder(spark, folder).exists(self.name) else []
        return read_folders(spark, schema, paths).select(*schema.names)


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    ``folder`` holds the output tables and their checkpoints. With ``drain``, the job processes all available
    input and stops; otherwise it triggers every ``trigger_seconds``. Messages may be read out of arrival
    order by up to ``disorder_seconds``. ``settings`` apply only to this job.
    """

    folder: str
    drain: bool = False
    trigger_seconds: float = LIVE_TRIGGER_SECONDS
    disorder_seconds: int = 0
    settings: Settings = field(default_factory=dict)

    def with_settings(self, overrides: Settings) -> "StreamRun":
        """Return a copy of this run with ``overrides`` merged into its SQL settings."""
        return replace(self, settings={**self.settings, **overrides})

    def with_event_time(
        self, stream: DataFrame, column: str = "received_at", late_seconds: int = 0
    ) -> DataFrame:
        """Set a watermark on the event-time ``column``, allowing ``late_seconds`` for late data.

        The returned column is shifted forward; call :func:`restore_timestamps` on the results to undo the shift.

        After :meth:`end_feed`, a sentinel row containing only a timestamp advances the watermark. It must
        reach the aggregation: Spark would push a filter on its other columns down below the watermark.
        Once the job has processed the sentinel, further input raises an error, as it could only be dropped.
        """
        spark = stream.sparkSession
        event_time = _shift_timestamp(column, _EVENT_TIME_OFFSET_SECONDS)
        if self._has_ended(spark):
            feed_ended_error = F.raise_error(
                f"the feed of {self.folder} was ended; new input needs a new folder"
            )
            event_time = F.when(event_time.isNull(), event_time).otherwise(
                feed_ended_error
            )
        Folder(spark, self._end_marker).create()
        sentinel_df = spark.readStream.text(self._end_marker).select(
            F.timestamp_seconds(F.lit(_END_OF_TIME_SECONDS)).alias(column)
        )
        combined_df = stream.withColumn(column, event_time).unionByName(
            sentinel_df, allowMissingColumns=True
        )
        return combined_df.withWatermark(
            column, f"{late_seconds + self.disorder_seconds} seconds"
        )

    def end_feed(self, spark: SparkSession) -> None:
        """Write the end-of-feed marker so that the job closes its remaining windows and sessions."""
        marker = Folder(spark, self._end_marker)
        if not marker.exists("ended"):
            marker.publish_text("ended", "ended\n")

    def has_committed(self, spark: SparkSession, output: OutputTable) -> bool:
        """Return whether the query that writes ``output`` has committed a batch."""
        return any(
            name.isdigit()
            for name in Folder(spark, self.folder).names(
                f"checkpoints/{output.name}/commits"
            )
        )

    def append(
        self, stream: DataFrame, output: OutputTable, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append each row to the output exactly once, using Spark's file sink."""
        writer = stream.writeStream.format("parquet").option(
            "path", output.path(self.folder)
        )
        return self._start(
            stream.sparkSession, writer.partitionBy(*partition_by), output
        )

    def append_batches(
        self,
        stream: DataFrame,
        output: OutputTable,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Append ``transform(batch_df)`` exactly once, for operations unsupported on streams, such as ranking.

        All rows of a window are emitted in the same batch, so ``transform`` always receives complete windows.
        """

        def transform_and_append(batch_df: DataFrame, batch_id: int) -> None:
            append_batch(transform(batch_df), output.path(self.folder), batch_id)

        return self.for_each_batch(stream, output, transform_and_append)

    def upsert(self, stream: DataFrame, output: OutputTable) -> StreamingQuery:
        """Upsert the aggregate rows updated by each batch."""
        table = output.keyed_table(stream.sparkSession, self.folder)
        return self.for_each_batch(stream, output, table.upsert, mode="update")

    def for_each_batch(
        self,
        stream: DataFrame,
        output: OutputTable,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` for each non-empty batch. The last batch may be reprocessed after a failure."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # count() evaluates every partition, which commits the streaming state regardless of what `handler` reads.
            with cached(batch_df):
                if batch_df.count():
                    handler(batch_df, batch_id)

        writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        return self._start(stream.sparkSession, writer, output)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, output: OutputTable
    ) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": f"{self.trigger_seconds} seconds"}
        )
        with changed_settings(
            spark, {**get_unset_defaults(spark, STREAM_SETTINGS), **self.settings}
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoints/{output.name}"
            )

    def _has_ended(self, spark: SparkSession) -> bool:
        """Return whether the end-of-feed sentinel has advanced the last committed watermark of any query."""
        checkpoints = Folder(spark, f"{self.folder}/checkpoints")
        for query in (
            checkpoints.names()
            if Folder(spark, self._end_marker).exists("ended")
            else []
        ):
            if batch_ids := [
                int(name)
                for name in checkpoints.names(f"{query}/commits")
                if name.isdigit()
            ]:
                commit = json.loads(
                    checkpoints.read_text(
                        f"{query}/commits/{max(batch_ids)}"
                    ).splitlines()[-1]
                )
                if commit["nextBatchWatermarkMs"] / 1000 > _END_OF_TIME_SECONDS / 2:
                    return True
        return False

    @property
    def _end_marker(self) -> str:
        return f"{self.folder}/checkpoints/end-of-feed"


def restore_timestamps(df: DataFrame) -> DataFrame:
    """Subtract the offset added by :meth:`StreamRun.with_event_time` from every timestamp column."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {
            name: _shift_timestamp(name, -_EVENT_TIME_OFFSET_SECONDS)
            for name in timestamp_cols
        }
    )


def _shift_timestamp(column: str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(column) + seconds * 1_000_000)


def await_job(job_queries: Queries) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise its error."""
    queries = (
        [job_queries] if isinstance(job_queries, StreamingQuery) else list(job_queries)
    )
    try:
        # Poll in Python so that a KeyboardInterrupt is handled cleanly.
        while any(query.isActive for query in queries) and not any(
            query.exception() for query in queries
        ):
            time.sleep(_POLL_SECONDS)
        for query in queries:
            if error := query.exception():
                raise error
    finally:
        for query in queries:
            query.stop()


def run_until(query: StreamingQuery, is_done: Callable[[], bool]) -> None:
    """Run a query until ``is_done()`` is true, then stop it once its current batch is committed."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    try:
        while query.isActive and not is_done():
            time.sleep(_POLL_SECONDS)
        committed_batch_id = get_last_batch_id()
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and get_last_batch_id() == committed_batch_id
        ):
            time.sleep(_POLL_SECONDS)
    finally:
        query.stop()
    await_job(query)
