"""Size limit for the Arrow batches that transfer text to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a limit.

    Spark's default suits narrow rows. Text batches use many times more memory once converted to Python objects.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
