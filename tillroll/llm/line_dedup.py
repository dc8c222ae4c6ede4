"""Line-level deduplication of text shared by many documents, such as menus, licences and signatures.

Only 128-bit line hashes are sorted. They are range-partitioned and ordered by document and position, so the
occurrence to keep comes first for each hash and a single pass is enough. The result is a run-length encoded
bitmap for each document with lines to drop. Everything runs in the JVM.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import (
    WHITE_SPACE,
    let,
    split_lines,
    pack_into_struct,
    unique_column_name,
    array_sum,
)
from tillroll.workspace import stored

_HASH_COLUMNS = ["hash_high", "hash_low"]
# Sample size per range partition, used to detect hot keys that would fill at least a quarter of a partition.
_SAMPLES_PER_RANGE = 100
_HOT_KEYS_PER_RANGE = 4


@dataclass(frozen=True)
class LineDedupConfig:
    """Configuration for line-level deduplication.

    Lines are normalised by trimming ASCII whitespace and lowercasing A-Z. A normalised line with at least
    ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept in only one of them:
    the one with the largest id, or the smallest if ``largest_id_first`` is false. Duplicates within that
    document are also kept unless ``only_once`` is set.
    """

    min_chars: int = 40
    min_documents: int = 5
    largest_id_first: bool = True
    only_once: bool = False


def drop_shared_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove shared lines from ``text`` and add ``n_lines`` (the original line count) and ``n_dropped``.

    Null or empty text counts as one empty line, and nulls are preserved. If all of a document's lines are
    dropped, it is returned with empty text. Rows with the same id count as one document but are all returned.
    Rows with a null id are excluded from the counts and pass through unchanged.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, config))


def build_keep_bitmaps(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``flips`` for each document with lines to drop.

    ``flips`` is the run-length encoded keep bitmap: the zero-based line numbers where it toggles, starting from
    "keep". For example, ``[3, 5]`` drops lines 3 and 4. ``text_hash`` identifies the text the bitmap applies to.
    """
    dropped = _find_occurrences_to_drop(
        stored(_explode_line_occurrences(docs, config.min_chars), "lines"), config
    )
    by_document = dropped.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("position")).alias("gaps")
    )
    return by_document.select(
        "doc_id", "text_hash", let(F.col("gaps"), _encode_bitmap_flips).alias("flips")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop the lines marked by ``build_keep_bitmaps``. Documents whose text has since changed are left as is."""
    bitmap_col_name = unique_column_name(docs, "bitmap")
    bitmap = F.col(bitmap_col_name)
    join_condition = (F.col("doc_id") == bitmap.doc_id) & (
        F.xxhash64("text") == bitmap.text_hash
    )
    # Use a shuffle hash join to avoid sorting the texts; the bitmaps are by far the smaller side.
    joined = docs.join(
        pack_into_struct(bitmaps, bitmap_col_name).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    deduped_text = let(
        split_lines("text"), lambda all_lines: _join_kept_lines(all_lines, bitmap.flips)
    )
    signed_flips = F.transform(
        bitmap.flips, lambda flip, index: F.when(index % 2 == 0, -flip).otherwise(flip)
    )
    return joined.withColumns(
        {
            "text": F.when(bitmap.isNull(), F.col("text")).otherwise(deduped_text),
            "n_lines": F.size(split_lines("text")).cast("long"),
            "n_dropped": F.coalesce(array_sum(signed_flips), F.lit(0)),
        }
    ).drop(bitmap_col_name)


def _explode_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    line = F.col("line")
    is_ascii = F.length(line) == F.octet_length(line)
    dedup_key = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .select(
            "doc_id",
            "text_hash",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .withColumn("line", F.btrim(line, F.lit(WHITE_SPACE)))
        .filter(F.length(line) >= min_chars)
        .withColumn("line", dedup_key)
        .withColumns({name: F.xxhash64(F.lit(name), line) for name in _HASH_COLUMNS})
        .drop("line")
    )


def _find_occurrences_to_drop(
    occurrences: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return the duplicate line occurrences to drop.

    To avoid skew, hot lines are also partitioned by document id, which spreads them across range partitions.
    Their document count and the id of the document that keeps them come from a precomputed aggregate.
    """
    sort_keys = [
        F.desc("doc_id") if config.largest_id_first else F.asc("doc_id"),
        "text_hash",
        "position",
    ]
    sorted_occurrences = (
        occurrences.join(
            F.broadcast(_find_hot_lines(occurrences, config)), _HASH_COLUMNS, "left"
        )
        .withColumn("piece", F.when(F.col("keeper").isNotNull(), F.col("doc_id")))
        .repartitionByRange(*_HASH_COLUMNS, "piece")
        .sortWithinPartitions(*_HASH_COLUMNS, "piece", *sort_keys)
    )
    window = Window.partitionBy(*_HASH_COLUMNS, "piece").orderBy(*sort_keys)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = sorted_occurrences.withColumn(
        "opens", ~F.lag("doc_id").over(window).eqNullSafe(F.col("doc_id"))
    ).withColumns(
        {
            "keeper": F.coalesce("keeper", F.first("doc_id").over(unbounded_window)),
            "documents": F.coalesce(
                "documents", F.count_if("opens").over(unbounded_window)
            ),
            "turn": F.rank().over(window),
        }
    )
    is_duplicate = (F.col("doc_id") != F.col("keeper")) | (
        F.lit(config.only_once) & (F.col("turn") > 1)
    )
    return ranked.filter(is_duplicate & (F.col("documents") >= config.min_documents))


def _find_hot_lines(occurrences: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Compute exact ``keeper`` and ``documents`` values for lines that would cause skew, at most a few per partition.

    Hot lines are detected by sampling. The sample affects only the partitioning, not the result.
    """
    num_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(
        1.0, _SAMPLES_PER_RANGE * num_partitions / max(occurrences.count(), 1)
    )
    sample_counts = occurrences.sample(fraction, seed=0).groupBy(*_HASH_COLUMNS).count()
    hot_keys = sample_counts.filter(
        F.col("count") * _HOT_KEYS_PER_RANGE >= _SAMPLES_PER_RANGE
    )
    hot_keys = hot_keys.orderBy(F.desc("count")).limit(
        _HOT_KEYS_PER_RANGE * num_partitions
    )
    retained_doc_id = F.max("doc_id") if config.largest_id_first else F.min("doc_id")
    return (
        occurrences.join(F.broadcast(hot_keys), _HASH_COLUMNS, "left_semi")
        .groupBy(*_HASH_COLUMNS)
        .agg(
            retained_doc_id.alias("keeper"),
            F.count_distinct("doc_id").alias("documents"),
        )
    )


def _encode_bitmap_flips(gaps: Column) -> Column:
    run_starts = F.filter(
        gaps, lambda position, index: ~F.get(gaps, index - 1).eqNullSafe(position - 1)
    )
    run_ends = F.filter(
        gaps, lambda position, index: ~F.get(gaps, index + 1).eqNullSafe(position + 1)
    )
    return F.sort_array(
        F.concat(run_starts, F.transform(run_ends, lambda end: end + 1))
    )


def _join_kept_lines(all_lines: Column, flips: Column) -> Column:
    def slice_kept_lines(index: Column) -> Column:
        start = F.coalesce(F.get(flips, index - 1), F.lit(0))
        return F.slice(
            all_lines,
            start + 1,
            F.coalesce(F.get(flips, index), F.size(all_lines)) - start,
        )

    return F.array_join(
        F.flatten(
            F.transform(F.sequence(F.lit(0), F.size(flips), F.lit(2)), slice_kept_lines)
        ),
        "\n",
    )
