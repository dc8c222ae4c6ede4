"""Test that archives round-trip their input pages and that their files follow the WARC format."""

import gzip
import hashlib
import io
import zlib
from collections import Counter

import pytest

from tests.comparing import assert_same_table
from tests.llm.building import (
    PAGES_SCHEMA,
    make_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tillroll.llm import queries, warc, warc_records

LAYOUT = warc.ArchiveLayout(file_bytes=20_000, min_shards=3)
# All pages and URLs are synthetic. Some imitate WARC syntax.
ROWS = [
    (n, f"https://example.com/{n}", f"<p>{generate_text(n if n % 3 else 0, 60)}</p>")
    for n in range(3, 300)
] + [
    (-1, None, None),
    (0, "https://example.com/é", ""),
    (1, "https://example.com/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    *[(300 + n, None, "é" * 50) for n in range(2)],
    *[(310 + n, None, "x" * 99) for n in range(2)],
    *[(320, "https://example.com/twice", "y" * 200)] * 2,
    (None, None, "z" * 200),
    (330, None, "z" * 200),
    (340, None, generate_text(1, 300_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive")
    pages_df = with_conflicting_columns(
        make_df(spark, ROWS, PAGES_SCHEMA), "payload", "shard", "original"
    )
    return path, sorted(warc.write_archive(pages_df, str(path), LAYOUT).collect())


def test_pages_round_trip_with_payloads_deduplicated(spark, archive):
    expected, responses = [], {}
    for page_id, url, html in ROWS:
        payload = (html or "").encode()
        size_and_digest = (len(payload), hashlib.sha256(payload).hexdigest())
        url = url and url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        if payload in responses and len(payload) >= 100:
            expected.append(
                (page_id, url, "revisit", responses[payload], *size_and_digest, None)
            )
        else:
            expected.append((page_id, url, "response", None, *size_and_digest, payload))
            responses[payload] = page_id
    assert Counter(
        map(tuple, warc.read_archive(spark, str(archive[0])).collect())
    ) == Counter(expected)


def test_files_are_sorted_rolled_by_size_and_match_manifest(archive):
    path, manifest = archive
    records = []
    for entry in manifest:
        content = (path / entry.file).read_bytes()
        assert (len(content), hashlib.sha256(content).hexdigest()) == (
            entry.bytes,
            entry.sha256,
        )
        assert entry.bytes <= LAYOUT.file_bytes or entry.records == 1
        file_records = []
        while content:
            decompressor = zlib.decompressobj(31)
            ((headers, _),) = warc_records.read_records(
                io.BytesIO(decompressor.decompress(content))
            )
            file_records.append(headers)
            content = decompressor.unused_data
        assert (
            file_records[0]["warc-type"] == "warcinfo"
            and len(file_records) == entry.records + 1
        )
        records += file_records[1:]
    assert len(manifest) > len({entry.shard for entry in manifest}) and not list(
        (path / "drafts").iterdir()
    )
    page_ids = [int(headers["warc-page-id"]) for headers in records[1:]]
    assert page_ids == sorted(page_ids)
    by_id = {headers["warc-record-id"]: headers for headers in records}
    assert len(by_id) == len(ROWS)
    revisit_targets = [
        by_id[headers["warc-refers-to"]]
        for headers in records
        if headers["warc-type"] == "revisit"
    ]
    assert {headers["warc-type"] for headers in revisit_targets} == {"response"}


def test_retry_after_partial_write_produces_identical_files(
    spread_out, archive, tmp_path
):
    path, manifest = archive
    (tmp_path / manifest[0].file).write_bytes((path / manifest[0].file).read_bytes())
    (tmp_path / "pages-000000-00000-stray.warc.gz").write_bytes(b"half a file")
    pages_df = make_df(spread_out, ROWS[::-1], PAGES_SCHEMA).repartition(5)
    assert (
        sorted(warc.write_archive(pages_df, str(tmp_path), LAYOUT).collect())
        == manifest
    )
    assert warc.read_archive(spread_out, str(tmp_path)).count() == len(ROWS)
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(tmp_path), LAYOUT)


def test_detects_corruption(archive):
    path, manifest = archive
    content = gzip.decompress((path / manifest[1].file).read_bytes())
    # Deliberately corrupt the archive by truncating it or altering a payload.
    for corrupted in (content[:-10], content.replace(b"<p>", b"<q>", 1)):
        with pytest.raises(ValueError):
            list(warc_records.read_pages(io.BytesIO(corrupted)))


def test_empty_input(spark, tmp_path):
    assert (
        warc.write_archive(make_df(spark, [], PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    assert warc.read_archive(spark, str(tmp_path)).collect() == []


def test_sample_pages_match_sql(spark, samples):
    expected = run_sql(queries.PAGE_ARCHIVE_ROUND_TRIP_SQL, samples / "sf0.01", "pages")
    assert_same_table(
        queries.page_archive_round_trip(spark, str(samples / "sf0.01")).toArrow(),
        expected,
    )


@pytest.mark.parametrize("count", [0, 7])
def test_restore_pages_resolves_revisit_payloads(spread_out, tmp_path, count):
    shared = "<p>é😀" * 30
    rows = [
        (None, "t", shared),
        (1, "u", shared),
        (1, "u", shared),
        (2, None, shared),
        (3, "v", "x"),
        (4, "w", "x"),
    ]
    rows = [*rows, (5, "y", None)][:count]
    warc.write_archive(make_df(spread_out, rows, PAGES_SCHEMA), str(tmp_path))
    restored = [
        tuple(row) for row in warc.restore_pages(spread_out, str(tmp_path)).collect()
    ]
    assert sorted(restored, key=str) == sorted(
        [(page_id, url, html or "") for page_id, url, html in rows], key=str
    )
