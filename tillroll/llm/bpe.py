"""Byte-level BPE encoding and decoding as tree reductions.

Encoded texts form a monoid: ``TreeCodec.join`` combines the encodings of two texts into the encoding of their
concatenation, and the empty text is the identity. A text is split in half recursively until the leaves are
short, and the encoded halves are joined bottom-up. The token ids match tiktoken's output for the whole text.

A join only has to re-encode a window around the boundary. No match of the split pattern contains a non-space
followed by whitespace, a letter followed by a non-letter or a digit followed by a non-digit. The pattern has no
lookbehind, and looks ahead only after whitespace. At such a *safe split point* pre-tokenization is therefore
independent of the surrounding text, and since merges never cross matches, the tokens beyond it can't change.

A single long match, such as a gene sequence or a script without spaces, has no safe split point. However, a token
sequence is the encoding of its bytes if and only if every adjacent pair encodes to itself: the first merge across
two tokens would also happen for that pair in isolation. So a growing window around the boundary is re-merged.
Once its two outermost tokens are unchanged, every adjacent pair is valid and the tokens outside it can be reused.
"""

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import limit_batch_bytes
from tillroll.llm.columns import WHITE_SPACE, null_to_empty

Ranks = Mapping[bytes, int]

# Pre-tokenization pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
LEAF_SIZE = 1024
# tiktoken's runtime can be quadratic in the match length, and its stack usage linear.
_LONGEST_PLAIN_WINDOW = 8192
_CHAR_CLASS_RUN = regex.compile(r"\p{L}++|\p{N}++|\s++|[^\s\p{L}\p{N}]++")
_CHAR_CLASS_RUN_REVERSE = regex.compile(_CHAR_CLASS_RUN.pattern, regex.REVERSE)
# Maximum characters at either end of a character-class run that can belong to another match, e.g. the letters of 'll.
_RUN_MARGIN = 2
_WINDOW_GROWTH = 4
_WINDOW_CACHE_SIZE = 1024


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a ``.tiktoken`` file, defaulting to the 50k vocabulary in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    fields = file.read_bytes().split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{file} is no byte-level vocabulary: it lacks single bytes")
    return ranks


def with_token_ids(
    docs: DataFrame, ranks: Ranks, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Add ``token_ids``, the encoding of ``text`` without special tokens. Requires no shuffle.

    Null or empty text yields an empty array. All rows are preserved, including duplicates and rows with a null
    id. Duplicate texts within a batch, such as those produced by upsampling, are encoded only once.
    """
    limit_batch_bytes(docs.sparkSession)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = TreeCodec(broadcast_ranks.value, leaf_size)
        for texts in batches:
            distinct = texts.dictionary_encode()
            yield _encode_batch(distinct.dictionary, codec).take(distinct.indices)

    return docs.withColumn("token_ids", encode(null_to_empty("text")))


def with_decoded(
    encoded: DataFrame, ranks: Ranks, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``. The result is valid UTF-8 if the ids encode a complete text.

    Null arrays and null ids produce no bytes. An out-of-vocabulary id raises an error.
    """
    limit_batch_bytes(encoded.sparkSession)
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(
        {rank: token for token, rank in ranks.items()}
    )

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(id_lists, broadcast_tokens.value, leaf_size)

    return encoded.withColumn("decoded", decode("token_ids"))


def with_round_trip(
    docs: DataFrame, ranks: Ranks, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded``, using one Python worker per task instead of two."""
    limit_batch_bytes(docs.sparkSession)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = TreeCodec(broadcast_ranks.value, leaf_size)
        for texts in batches:
            distinct = texts.dictionary_encode()
            ids = _encode_batch(distinct.dictionary, codec)
            decoded = _decode_batch(ids, codec.tokens, leaf_size)
            yield pa.StructArray.from_arrays(
                [ids, decoded], ["token_ids", "decoded"]
            ).take(distinct.indices)

    with_struct = docs.withColumn("token_ids", encode(null_to_empty("text")))
    return with_struct.withColumns(
        {name: F.col("token_ids")[name] for name in ("token_ids", "decoded")}
    )


def decode_ids(
    ids: Sequence[int], tokens: Mapping[int, bytes], leaf_size: int = LEAF_SIZE
) -> bytes:
    """Decode token ids to bytes by tree reduction. A multi-byte character may span two leaves."""
    if len(ids) <= leaf_size:
        return b"".join(map(tokens.__getitem__, ids))
    middle = len(ids) // 2
    return decode_ids(ids[:middle], tokens, leaf_size) + decode_ids(
        ids[middle:], tokens, leaf_size
    )


class EncodedText(NamedTuple):
    """A text and its token ids when encoded in isolation."""

    text: str
    ids: list[int]


class TreeCodec:
    """Tree-reduction BPE encoder, instantiated once per task."""

    def __init__(self, ranks: Ranks, leaf_size: int = LEAF_SIZE):
        self._ranks = ranks
        self._leaf_size = leaf_size
        self.tokens = {rank: token for token, rank in ranks.items()}
        # A match that is itself a token bypasses merging, so the margin must exceed the longest token.
        self._margin = max(map(len, ranks)) + _RUN_MARGIN
        self._plain = tiktoken.Encoding(
            "leaves", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._merge_window = lru_cache(_WINDOW_CACHE_SIZE)(self._merge_by_heap)

    def encode(self, text: str) -> EncodedText:
        """Recursively encode both halves of the text and join the results."""
        if len(text) <= self._leaf_size:
            return EncodedText(text, self._encode_window(text))
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: EncodedText, right: EncodedText) -> EncodedText:
        """Return the encoding of the two texts concatenated."""
        if not left.text or not right.text:
            return left if left.text else right
        return EncodedText(
            left.text + right.text,
            self._join_in_match(left, right) or self._join_at_cuts(left, right),
        )

    def _join_in_match(self, left: EncodedText, right: EncodedText) -> list[int] | None:
        """Re-merge a growing window until its outer tokens are stable; return None if it nears an end of the match."""
        lookback = lookahead = 1
        while True:
            tail = decode_ids(left.ids[-lookback:], self.tokens)
            head = decode_ids(right.ids[:lookahead], self.tokens)
            left_chars = len(tail) + self._margin
            right_chars = len(head) + self._margin
            context = left.text[-left_chars:] + right.text[:right_chars]
            if len(context) < left_chars + right_chars or not _CHAR_CLASS_RUN.fullmatch(
                context
            ):
                return None
            merged = self._merge(tail + head)
            left_stable = merged[0] == left.ids[-lookback]
            right_stable = merged[-1] == right.ids[lookahead - 1]
            if left_stable and right_stable:
                return left.ids[:-lookback] + merged + right.ids[lookahead:]
            lookback *= 1 if left_stable else _WINDOW_GROWTH
            lookahead *= 1 if right_stable else _WINDOW_GROWTH

    def _join_at_cuts(self, left: EncodedText, right: EncodedText) -> list[int]:
        """Re-encode a window around the boundary, extended on each side to a safe split point or the text's end."""
        run_start = _CHAR_CLASS_RUN_REVERSE.match(left.text).start()
        run_end = _CHAR_CLASS_RUN.match(right.text).end()
        start = next(
            (pos for pos in range(run_start, 0, -1) if _is_safe_split(left.text, pos)),
            0,
        )
        end = next(
            (
                pos
                for pos in range(run_end, len(right.text))
                if _is_safe_split(right.text, pos)
            ),
            len(right.text),
        )
        tail, head = left.text[start:], right.text[:end]
        prefix_ids = left.ids[
            : len(left.ids) - self._tokens_covering(tail, reversed(left.ids))
        ]
        suffix_ids = right.ids[self._tokens_covering(head, right.ids) :]
        return prefix_ids + self._encode_window(tail + head) + suffix_ids

    def _tokens_covering(self, text: str, ids: Iterable[int]) -> int:
        ids = iter(ids)
        remaining_bytes = len(text.encode())
        count = 0
        while remaining_bytes > 0:
            remaining_bytes -= len(self.tokens[next(ids)])
            count += 1
        return count

    def _encode_window(self, text: str) -> list[int]:
        if len(text) <= _LONGEST_PLAIN_WINDOW:
            return self._plain.encode_ordinary(text)
        return [
            rank
            for match in regex.findall(SPLIT_PATTERN, text)
            for rank in self._merge(match.encode())
        ]

    def _merge(self, piece: bytes) -> list[int]:
        """Encode one match in small chunks, extending each chunk's lookback until the first token is stable.

        In a repetitive run, such as a line of dashes, a join can shift every subsequent token. The windows
        of such a run also repeat, so caching means each is merged only once.
        """
        ids = list(self._merge_window(piece[: self._margin]))
        for start in range(self._margin, len(piece), self._margin):
            chunk = piece[start : start + self._margin]
            lookback = 1
            while True:
                merged = self._merge_window(
                    decode_ids(ids[-lookback:], self.tokens) + chunk
                )
                if lookback >= len(ids) or merged[0] == ids[-lookback]:
                    break
                lookback *= _WINDOW_GROWTH
            ids[-lookback:] = merged
        return ids

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Merge adjacent pairs using a heap, lowest rank then leftmost first. ``ends`` links each part to the next."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        size = len(piece)
        ends = [*range(1, size + 1), None]
        previous = list(range(-1, size))
        heap = []

        def push_candidate(start: int, end: int | None) -> None:
            if (
                start >= 0
                and end is not None
                and (rank := self._ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := ends[start]) is not None and ends[middle] == end:
                ends[start], ends[middle], previous[end] = end, None, start
                push_candidate(previous[start], end)
                push_candidate(start, ends[end])
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(ends)
            if end is not None
        ]


def _encode_batch(texts: pa.Array, codec: TreeCodec) -> pa.Array:
    """Encode a batch, holding only one text at a time as Python objects, which use ten times the memory."""
    return pa.array(
        [np.array(codec.encode(text.as_py()).ids, np.int32) for text in texts],
        pa.list_(pa.int32()),
    )


def _decode_batch(
    id_lists: pa.Array, tokens: Mapping[int, bytes], leaf_size: int
) -> pa.Array:
    rows = (
        ids.values.drop_null().to_numpy().tolist() if ids.is_valid else []
        for ids in id_lists
    )
    return pa.array([decode_ids(ids, tokens, leaf_size) for ids in rows], pa.binary())


def _is_safe_split(text: str, pos: int) -> bool:
    """Return whether ``pos`` is a pre-tokenization boundary regardless of the surrounding text.

    Code points unassigned in this Python version may be letters to the tokenizer, so they don't imply a boundary.
    """
    prev_char, next_char = text[pos - 1], text[pos]
    if next_char in WHITE_SPACE:
        return not prev_char.isspace()
    prev_class = unicodedata.category(prev_char)[0]
    next_category = unicodedata.category(next_char)
    return (
        prev_class in "LN" and next_category[0] != prev_class and next_category != "Cn"
    )
