"""Predefined corpus queries. Each applies one operator to a full table and returns per-row results.

A query takes a SparkSession and ``sf_dir``, the directory containing ``documents.parquet``, ``pages.parquet`` and
``embeddings.parquet``. Large outputs are returned as digests. Queries that write data use a new directory
under ``spark.checkpoint.dir``. Where a query can be expressed in SQL, an adjacent constant holds the DuckDB
equivalent, and the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    html_text,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    search,
    sharding,
    token_counts,
    warc,
)
from tillroll.llm.columns import null_to_empty
from tillroll.llm.minhash import SimilarityConfig
from tillroll.workspace import scratch_path

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. A single small file is repartitioned to avoid processing it in one task."""
    df = spark.read.parquet(f"{sf_dir}/{table_name}.parquet")
    size_row = (
        df.select(df.metadataColumn("_metadata").file_size).first()
        if len(df.inputFiles()) == 1
        else None
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if size_row and size_row[0] <= _ROW_GROUP_BYTES
        else df
    )


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them only in the one with the highest id."""
    deduped = line_dedup.drop_shared_lines(read_table(spark, sf_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


SHARED_LINE_REMOVAL_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS position FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT keyed.*, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def resharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot after resharding from six hash shards to eight of equal byte size."""
    corpus = sharding.ShardedCorpus(spark, scratch_path(spark, "shards"))
    corpus.create(read_table(spark, sf_dir, "documents"), shards=6)
    corpus.reshard([1] * 8)
    return corpus.read().select(
        "doc_id",
        sharding.stored_size("text").alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return html_text.with_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their word bigrams."""
    return near_dedup.near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    decoded = bpe.with_round_trip(
        read_table(spark, sf_dir, "documents"), bpe.load_ranks()
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_length_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document length in tokens, return the document count, quantile and tokens retained by truncation."""
    docs = read_table(spark, sf_dir, "documents")
    return token_counts.length_profile(
        token_counts.length_histogram(docs, bpe.load_ranks())
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language reference, and filter result."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = quality.with_quality(read_table(spark, sf_dir, "documents"))
    return scored.select(
        "doc_id", *metric_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * 256)
    quantized = F.transform(
        scaled, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x))
    )
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return search.top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id WHERE query.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def page_archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives with payload deduplication, then read back each page's record."""
    path = scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, sf_dir, "pages"), path)
    records = warc.read_archive(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


PAGE_ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
linked AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(first IS NULL, 'response', 'revisit') AS record_type,
       first AS refers_to
FROM linked
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document, using round-robin source weights 1, 2, 3 and at most three copies."""
    sizes = mixing.document_sizes(read_table(spark, sf_dir, "documents"))
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    copy_counts = mixing.with_copies(sizes, plan, size=F.col("size"))
    return copy_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
