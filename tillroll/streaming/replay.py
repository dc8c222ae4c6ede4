"""Backfills: run a streaming job over recorded input to build its historical tables.

The input is split into chunks, with its rows unchanged. The job starts once per chunk and stops when it has
caught up, so it resumes from its checkpoint every time and its state never has to hold the full history.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.filesystem import Folder
from tillroll.sources.streams import read_sales_stream, read_table_stream
from tillroll.streaming.run import Queries, StreamRun, await_job
from tillroll.workspace import scratch_path

Job = Callable[[DataFrame, StreamRun], Queries]

# Target number of input rows per state partition in each chunk.
_ROWS_PER_PARTITION = 250_000
# Without a shuffle, every task writes one file per chunk, which is only acceptable for a few chunks.
_FEW_DELIVERIES = 4


def replay(
    recording: DataFrame,
    job: Job,
    folder: str | None = None,
    clock: str = "received_at",
    keep_open: bool = False,
) -> str:
    """Replay an entire table through a streaming job, ordered by the ``clock`` timestamp column.

    Returns the job's folder: ``folder`` if given, which must not exist yet, or else a scratch folder. The final
    windows are closed and the job rejects further input, unless ``keep_open`` is set so it can continue live.
    """
    backfill = _Backfill(recording, recording.count(), folder)
    # Split at quantiles to keep the chunks evenly sized regardless of outlier timestamps.
    micros = F.unix_micros(clock)
    percentiles = [i / backfill.deliveries for i in range(1, backfill.deliveries)]
    (bounds,) = recording.agg(
        F.percentile_approx(micros, percentiles, 100 * backfill.deliveries)
    ).first()
    backfill.prepare(
        F.size(F.filter(F.lit(bounds or [0]), lambda bound: bound < micros)),
        recording.columns,
        "parquet",
    )
    return backfill.run(
        job,
        read_table_stream(recording.sparkSession, backfill.inbox, recording.schema),
        keep_open,
    )


def replay_files(numbered_lines: DataFrame, job: Job, folder: str | None = None) -> str:
    """Like :func:`replay`, for recorded sales files. Each file is replayed as text within a single chunk."""
    backfill = _Backfill(numbered_lines, numbered_lines.count(), folder)
    backfill.prepare(
        F.pmod(F.xxhash64("file_name"), F.lit(backfill.deliveries)), ["line"], "text"
    )
    return backfill.run(
        job, read_sales_stream(numbered_lines.sparkSession, backfill.inbox)
    )


class _Backfill:
    def __init__(self, recording: DataFrame, rows: int, folder: str | None):
        self._recording = recording
        self._spark = recording.sparkSession
        if folder and Folder(self._spark, folder).exists():
            raise FileExistsError(f"{folder} already exists")
        self._staging = Folder(self._spark, scratch_path(self._spark, "replay"))
        self.inbox = f"{self._staging.path}/inbox"
        Folder(self._spark, self.inbox).create()

        # Spark never coalesces streaming state partitions, so use fewer of them for small inputs.
        target_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            math.ceil(rows / _ROWS_PER_PARTITION),
        )
        partitions = min(
            target_partitions, int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.deliveries = max(2, math.ceil(rows / (partitions * _ROWS_PER_PARTITION)))
        self._run = StreamRun(
            folder or f"{self._staging.path}/job",
            drain=True,
            settings={"spark.sql.shuffle.partitions": partitions},
        )

    def prepare(self, chunk_id: Column, columns: list[str], file_format: str) -> None:
        """Stage all chunks in one pass, outside the stream's input folder."""
        chunked_df = self._recording.select(*columns, chunk_id.alias("delivery"))
        if self.deliveries > _FEW_DELIVERIES:
            chunked_df = chunked_df.hint("rebalance", "delivery")
        chunked_df.write.save(
            f"{self._staging.path}/pending", file_format, partitionBy="delivery"
        )

    def run(self, job: Job, stream: DataFrame, keep_open: bool = False) -> str:
        """Move the chunks into the input folder one at a time, letting the job catch up after each."""
        pending_dirs = [
            name
            for name in self._staging.names("pending")
            if name.startswith("delivery=")
        ]
        chunk_ids = sorted(int(name.removeprefix("delivery=")) for name in pending_dirs)
        for chunk_id in chunk_ids:
            self._staging.move(f"pending/delivery={chunk_id}", f"inbox/{chunk_id}")
            is_last = chunk_id == chunk_ids[-1]
            if is_last and not keep_open:
                self._run.end_feed(self._spark)
            # Windows closed by one chunk are emitted with the next, which saves a micro-batch per chunk.
            run = self._run.with_settings(
                {"spark.sql.streaming.noDataMicroBatches.enabled": is_last}
            )
            await_job(job(stream, run))
        return self._run.folder
