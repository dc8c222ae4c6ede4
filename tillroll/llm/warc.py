"""Write pages to sharded WARC archives and read them back.

Output is deterministic: the same pages produce byte-identical files regardless of input partitioning or task
retries. Records are range-partitioned into shards and sorted by page id, and each shard rolls over to a new file
at the size limit. A task writes to a temporary file and then renames it to a name containing its checksum. The
archive is complete once Spark has committed the manifest; readers only read files listed in the manifest.

Tasks access the directory through Arrow's file systems, which support shared mounts, HDFS and object stores.
"""

import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.filesystem import Folder
from tillroll.llm import warc_records
from tillroll.llm.batches import BATCH_BYTES, limit_batch_bytes
from tillroll.llm.columns import null_to_empty, range_index
from tillroll.workspace import ScratchSpace, stored

MANIFEST_COLUMNS = "file string, shard int, records long, bytes long, sha256 string, first_id long, last_id long"
_SAMPLES_PER_SHARD = 32
_HEADER_BYTES = 500


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, compression and deduplication settings for an archive.

    Each shard is written by one task and holds about ``shard_bytes`` of pages, or less if needed to reach
    ``min_shards``. No file exceeds ``file_bytes`` after compression unless a single record does. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated. Pages have no timestamp, so all records use ``date``.
    """

    file_bytes: int = 256 << 20
    shard_bytes: int = 2 << 30
    min_shards: int = 16
    min_revisit_bytes: int = 100
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per page, with UTF-8 encoded ``html`` as its payload, and return the manifest.

    Among pages with identical payloads, the one with the smallest id is written as a response record and the rest
    as revisit records; null ids sort first and the URL breaks ties. Duplicate rows each get their own record. Null
    ``html`` becomes an empty payload. A null or empty URL reads back as null, and spaces and control characters in
    URLs are percent-encoded. A failed write can be retried at the same path; a committed archive is never
    overwritten.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if folder.exists("manifest"):
        raise FileExistsError(f"{path} already holds an archive")
    limit_batch_bytes(spark)
    archive_uri = folder.address()
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_COLUMNS))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
            yield pa.RecordBatch.from_pylist(
                list(_write_shard(shard_rows, shard, archive_uri, layout)), schema
            )

    temp_path = f"drafts/manifest-{uuid4().hex}"
    with ScratchSpace() as scratch:
        _build_sorted_records(pages, layout, scratch).mapInArrow(
            write_partition, MANIFEST_COLUMNS
        ).write.json(f"{path}/{temp_path}")
    folder.move(temp_path, "manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row of ``MANIFEST_COLUMNS`` per archive file. Sorting by file name gives ascending page ids."""
    return spark.read.schema(MANIFEST_COLUMNS).json(f"{path}/manifest")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive into a DataFrame with one row per page.

    Rows have ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` (hex SHA-256).
    A response also has its ``payload``; a revisit has the response's page id in ``refers_to`` instead.
    Files are streamed, and a digest mismatch raises an error.
    """
    archive_uri = Folder(spark, path).address()
    schema = to_arrow_schema(StructType.fromDDL(warc_records.RECORD_COLUMNS))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for page in _read_file(entry, archive_uri):
                buffer.append(page)
                buffer_bytes += _HEADER_BYTES + len(page["payload"] or b"")
                if buffer_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    manifest = read_manifest(spark, path)
    partitioned_by_file = manifest.repartitionByRange(max(1, manifest.count()), "file")
    return partitioned_by_file.mapInArrow(read_partition, warc_records.RECORD_COLUMNS)


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for every record, resolving revisits to their original payloads.

    Null ``html`` is restored as an empty string. The files are read once and materialized as a table, so that Spark
    can split join partitions skewed by a heavily duplicated payload.
    """
    records = stored(read_archive(spark, path), "records")
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop("payload")
    pages = responses.unionByName(
        revisits.join(responses.select("payload_digest", "payload"), "payload_digest")
    )
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def _build_sorted_records(
    pages: DataFrame, layout: ArchiveLayout, scratch: ScratchSpace
) -> DataFrame:
    """Return the pages in write order, each with its ``shard`` and, for revisits, its ``original``.

    Duplicates are detected from digests alone. References to the originals are unioned and sorted with the pages
    rather than joined to them, so payloads are shuffled only once, by id, and a common payload causes no skew.
    """
    payload = null_to_empty("html").cast("binary")
    key_cols = ["page_id", "url", "digest"]
    records = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    records = records.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    digest_index = scratch.store(
        records.select(*key_cols, F.length("payload").alias("size")), "digests"
    )

    originals = (
        digest_index.where(F.col("size") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where(F.col("pages") > 1)
    )
    references = digest_index.join(
        scratch.store(originals, "originals"), "digest"
    ).select(*key_cols, "original")

    bounds = _compute_shard_bounds(digest_index, layout)
    references_first = Window.partitionBy("shard", *key_cols).orderBy(
        F.col("payload").isNotNull()
    )
    running_window = references_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_response = (F.struct("page_id", "url") == F.col("original")) & (
        F.col("copy") == 0
    )
    return (
        records.unionByName(references, allowMissingColumns=True)
        .withColumn("shard", range_index(F.col("page_id"), bounds, "long"))
        .repartitionById(len(bounds) + 1, F.col("shard"))
        .withColumns(
            {
                "original": F.first("original").over(running_window),
                "copy": F.count("payload").over(running_window) - 1,
            }
        )
        .where(F.col("payload").isNotNull())
        .withColumn("original", F.when(~is_response, F.col("original")))
        .sortWithinPartitions("shard", *key_cols)
        .drop("digest")
    )


def _compute_shard_bounds(digest_index: DataFrame, layout: ArchiveLayout) -> list[int]:
    """Return the page ids at which new shards start.

    Spark's range partitioning varies between runs, so this uses a deterministic, size-weighted hash sample.
    """
    record_bytes = F.col("size") + _HEADER_BYTES
    (total_bytes,) = digest_index.agg(F.sum(record_bytes)).first()
    stride = max(
        1,
        min(layout.shard_bytes, (total_bytes or 0) // layout.min_shards)
        // _SAMPLES_PER_SHARD,
    )
    draws = F.floor(
        (F.pmod(F.xxhash64("page_id"), F.lit(stride)) + record_bytes) / stride
    ).alias("draws")
    sampled = digest_index.select("page_id", draws).where(
        F.col("page_id").isNotNull() & (F.col("draws") > 0)
    )
    bounds, samples_in_shard = set(), 0
    for page_id, sample_count in sorted(sampled.collect()):
        if samples_in_shard >= _SAMPLES_PER_SHARD:
            bounds.add(page_id)
            samples_in_shard = 0
        samples_in_shard += sample_count
    return sorted(bounds)


def _write_shard(
    pages: Iterable[dict], shard: int, archive_uri: str, layout: ArchiveLayout
) -> Iterator[dict]:
    """Write the files of one shard and yield their manifest entries. Each record is a separate gzip member."""
    filesystem, root = fs.FileSystem.from_uri(archive_uri)
    filesystem.create_dir(f"{root}/drafts")

    def compress(record: bytes) -> bytes:
        return zlib.compress(
            record, layout.compression_level, wbits=zlib.MAX_WBITS | 16
        )

    members = (
        (page["page_id"], compress(warc_records.build_page_record(page, layout.date)))
        for page in pages
    )
    file_index, (page_id, content) = 0, next(members)
    while content:
        stem = f"pages-{shard:06d}-{file_index:05d}"
        temp_path = f"{root}/drafts/{stem}-{uuid4().hex}"
        warcinfo = compress(
            warc_records.build_warcinfo_record(
                f"{stem} {hashlib.sha256(content).hexdigest()}", layout.date
            )
        )
        entry = {
            "shard": shard,
            "records": 0,
            "bytes": len(warcinfo),
            "first_id": page_id,
        }
        checksum = hashlib.sha256(warcinfo)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as stream:
            stream.write(warcinfo)
            while content and (
                not entry["records"]
                or entry["bytes"] + len(content) <= layout.file_bytes
            ):
                stream.write(content)
                checksum.update(content)
                entry.update(
                    records=entry["records"] + 1,
                    bytes=entry["bytes"] + len(content),
                    last_id=page_id,
                )
                page_id, content = next(members, (None, b""))

        file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        if filesystem.get_file_info(f"{root}/{file_name}").is_file:
            filesystem.delete_file(temp_path)
        else:
            filesystem.move(temp_path, f"{root}/{file_name}")
        yield entry | {"file": file_name, "sha256": checksum.hexdigest()}
        file_index += 1


def _read_file(entry: dict, archive_uri: str) -> Iterator[dict]:
    filesystem, root = fs.FileSystem.from_uri(archive_uri)
    count = 0
    with filesystem.open_input_stream(
        f"{root}/{entry['file']}", compression="gzip"
    ) as stream:
        for count, page in enumerate(
            warc_records.read_pages(io.BufferedReader(stream, BATCH_BYTES)), 1
        ):
            yield page
    if count != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {count} records instead of {entry['records']}"
        )
