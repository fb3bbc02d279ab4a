import base64
import gzip
import hashlib
import re
from collections import Counter
from datetime import datetime, timezone
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadbay.llm.queries import warc_round_trip
from loadbay.llm.warc import (
    ArchiveLayout,
    read_manifest,
    read_warc,
    resolve_revisits,
    write_warc,
)
from loadbay.sources.folders import Folder
from tests.llm.corpora import collect_multiset, generate_text

OUTPUT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

# Synthetic test data. The body of page 7 and the URL of page 8 attempt WARC header injection.
EDGE_CASE_PAGES = [
    (5, "http://b.example/", "same"),
    (-3, "http://z.example/", "same"),
    (None, "http://a.example/", "same"),
    (1, None, None),
    (2, "", ""),
    (4, "http://c.example/", "twice"),
    (4, "http://c.example/", "twice"),
    (4, "http://c.example/", "same id, other page 漢字 \x00"),
    (7, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "http://é.example/a b\r\nWARC-Type: revisit", "x"),
    (9, "http://e.example/" + "long" * 5000, generate_text(1, 400_000)),
]


@pytest.fixture
def pages(spark):
    def create_pages_df(rows):
        df = spark.createDataFrame(rows, "page_id long, url string, html string")
        return df.withColumns(
            dict.fromkeys(("key", "date", "payload", "copy"), F.lit("mine"))
        )

    return create_pages_df


def brute_force(rows, min_bytes=0):
    original_ids, expected = {}, Counter()
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = payload in original_ids and len(payload) >= min_bytes
        type_and_ref = (
            ("revisit", original_ids[payload]) if is_revisit else ("response", None)
        )
        original_ids.setdefault(payload, page_id)
        expected[page_id, len(payload), digest, *type_and_ref] += 1
    return expected


def read_archive_files(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


def generate_skewed_pages():
    """Generate pages where a third of the rows share the same URL and payload."""
    unique_pages = [
        (n, f"http://h{n % 7}.example/{n}", generate_text(n, 300)) for n in range(400)
    ]
    return unique_pages + [
        (n, "http://h3.example/", generate_text(3, 300)) for n in range(400, 600)
    ]


def test_sample_pages_round_trip(spark, corpus_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    ]
    assert collect_multiset(
        warc_round_trip(spark, corpus_dir), *OUTPUT_COLUMNS
    ) == brute_force(rows)


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, pages, tmp_path, min_bytes):
    archive_dir = str(tmp_path / "an archive")
    write_warc(pages(EDGE_CASE_PAGES), archive_dir, min_revisit_bytes=min_bytes)
    result_df = resolve_revisits(read_warc(spark, archive_dir))
    assert collect_multiset(result_df, *OUTPUT_COLUMNS) == brute_force(
        EDGE_CASE_PAGES, min_bytes
    )
    assert collect_multiset(
        result_df.selectExpr("page_id", "string(payload)")
    ) == Counter((page_id, html or "") for page_id, _, html in EDGE_CASE_PAGES)
    urls = dict(result_df.select("page_id", "url").collect())
    assert urls[1] == "about:blank"
    assert urls[8] == "http://%C3%A9.example/a%20b%0D%0AWARC-Type:%20revisit"


def test_files_are_sorted_rolled_by_size_and_deterministic(spark, pages, tmp_path):
    layout = ArchiveLayout(file_bytes=20_000, shard_bytes=200_000)
    rows = generate_skewed_pages()
    manifest_df = write_warc(pages(rows).coalesce(1), str(tmp_path / "a"), layout)
    write_warc(pages(rows[::-1]).repartition(7), str(tmp_path / "b"), layout)
    files = read_archive_files(tmp_path / "a")
    assert files == read_archive_files(tmp_path / "b")
    assert collect_multiset(manifest_df, "file", "file_bytes", "sha256") == Counter(
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    )
    assert max(map(len, files.values())) <= layout.file_bytes

    result_df = resolve_revisits(read_warc(spark, str(tmp_path / "b")))
    assert collect_multiset(result_df, *OUTPUT_COLUMNS) == brute_force(rows)
    records = result_df.sort("file", "offset").collect()
    assert [(r.url, r.page_id) for r in records] == sorted(
        (url, n) for n, url, _ in rows
    )
    for prev, curr in pairwise(records):
        is_rollover = (
            prev.file != curr.file
            and prev.file.split("-")[1] == curr.file.split("-")[1]
        )
        assert (
            not is_rollover or len(files[prev.file]) + curr.length > layout.file_bytes
        )
    shard_sizes = Counter(record.file.split("-")[1] for record in records)
    assert (
        len(files) > len(shard_sizes) >= 5 and max(shard_sizes.values()) < len(rows) / 2
    )


def test_record_is_readable_by_offset_with_standard_gzip(spark, pages, tmp_path):
    rows = [(1, "http://a.example/", "<p>é</p>"), (2, "http://b.example/", "<p>é</p>")]
    fetched_at = F.lit(datetime(2024, 3, 10, 7, 30, tzinfo=timezone.utc))
    write_warc(
        pages(rows).withColumn("fetched", fetched_at),
        str(tmp_path),
        date_column="fetched",
    )
    (data,) = read_archive_files(tmp_path).values()
    response, revisit = (
        gzip.decompress(data[row.offset :][: row.length]).decode()
        for row in read_warc(spark, str(tmp_path)).sort("page_id").collect()
    )
    assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert (
        response.endswith("Content-Length: 9\r\n\r\n<p>é</p>\r\n\r\n")
        and "<p>" not in revisit
    )
    assert (
        f"WARC-Refers-To: {re.search('WARC-Record-ID: (.*)', response)[1]}" in revisit
    )
    assert "WARC-Refers-To-Date: 2024-03-10T07:30:00Z\r\n" in revisit


def test_archive_is_committed_only_when_manifest_is_published(
    spark, pages, tmp_path, monkeypatch
):
    rows = generate_skewed_pages()[:20]
    archive_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "publish", lambda *_: 1 / 0)
        write_warc(
            pages(rows + [(99, "http://z.example/", "stray")]),
            archive_dir,
            ArchiveLayout(5000),
        )
    assert read_archive_files(archive_dir)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_manifest(spark, archive_dir)
    write_warc(pages(rows), archive_dir, ArchiveLayout(5000))
    assert collect_multiset(
        resolve_revisits(read_warc(spark, archive_dir)), *OUTPUT_COLUMNS
    ) == brute_force(rows)
    with pytest.raises(FileExistsError):
        write_warc(pages(rows), archive_dir)


def test_read_fails_on_corrupt_file(spark, pages, tmp_path):
    write_warc(pages([(1, "http://a.example/", "right")]), str(tmp_path))
    ((name, data),) = read_archive_files(tmp_path).items()
    # Corrupt the file in two ways: substitute a payload of the same length, and truncate it.
    altered = gzip.compress(gzip.decompress(data).replace(b"right", b"wrong"))
    for corrupt_data, expected_error in (altered, "does not match its header"), (
        data[:-9],
        "cut off",
    ):
        (tmp_path / name).write_bytes(corrupt_data)
        with pytest.raises(Exception, match=expected_error):
            read_warc(spark, str(tmp_path), payloads=False).collect()


def test_empty_table(spark, pages, tmp_path):
    assert write_warc(pages([]), str(tmp_path)).collect() == []
    assert resolve_revisits(read_warc(spark, str(tmp_path))).collect() == []
