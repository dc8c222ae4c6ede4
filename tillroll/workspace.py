"""Intermediate results, materialized in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.filesystem import TemporaryFolder
from tillroll.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    It may be left unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillroll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared folder. Its contents are deleted when the application exits."""
    return f"{TemporaryFolder(spark, get_shared_folder(spark)).path}/{label}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame as a temporary Parquet table.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner accurate
    size statistics. This suits join inputs: Spark broadcasts a table that is actually small, and it can
    split a skewed key in a join with a table, but not in a join with an aggregation.
    """
    return _written(rows, scratch_path(rows.sparkSession, label))


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace(AbstractContextManager):
    """Context manager for temporary tables, such as the intermediate results of a loop."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Like :func:`stored`, but the table is deleted when the context exits."""
        folder = TemporaryFolder(
            rows.sparkSession, get_shared_folder(rows.sparkSession)
        )
        table = _written(rows, f"{folder.path}/{label}")
        self._folders[table] = folder
        return table

    def replace(self, table: DataFrame, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows``, which may depend on ``table``, then delete ``table`` if this context owns it."""
        new_table = self.store(rows, label)
        if folder := self._folders.pop(table, None):
            folder.remove()
        return new_table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from cleanup when the context exits."""
        del self._folders[table]
        return table

    def __exit__(self, *exc_info: object) -> None:
        while self._folders:
            self._folders.popitem()[1].remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame on the executors until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
