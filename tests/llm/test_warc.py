"""Test WARC write/read round trips using synthetic pages and fake embedded records."""

import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from skyledger.llm.queries import PAGE_INDEX_SQL, warc_round_trip
from skyledger.llm.warc_reader import index_pages, read_warc
from skyledger.llm.warc_writer import write_warc
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text, run_sql, count_by_columns

PAGES_SCHEMA = "page_id long, url string, html string"
INDEX_COLUMNS = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"


def make_warc_record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\nContent-Length: %d\r\n\r\n"
    return header % len(block) + block + b"\r\n\r\n"


def reference_index(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, text in pages
            if text == html and other_id is not None
        ]
        is_revisit = (
            page_id is not None and len(payload) >= 1000 and page_id < max(matching_ids)
        )
        record_fields = (
            ("revisit", max(matching_ids)) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_pages(spark, tmp_path, compress):
    bodies = [
        None,
        "",
        "x" * 999,
        "é" * 500,
        make_warc_record(b"forged").decode() * 40,
        generate_text(1, 20_000),
    ]
    pages = [
        (i, f"http://site.example/{i}", bodies[i % len(bodies)]) for i in range(30)
    ]
    pages += [pages[3], pages[27], (None, None, bodies[3])]
    pages += [(40, "a\r\nContent-Length: 1", "\r\n" * 9)]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(
        {"digest": F.lit(1), "uri": F.lit(2)}
    )
    files_df = write_warc(
        pages_df.coalesce(2), str(tmp_path), compress=compress, max_file_bytes=50_000
    )

    sizes = {path.name: path.stat().st_size for path in tmp_path.iterdir()}
    assert {row.file: row.bytes for row in files_df.collect()} == sizes
    index_df = index_pages(read_warc(spark, str(tmp_path), split_bytes=1500))
    assert count_by_columns(index_df, *INDEX_COLUMNS) == Counter(reference_index(pages))
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


@pytest.mark.parametrize("name", ["a b+c%20.warc", "nested.warc.gz"])
def test_records_embedded_in_payloads_are_not_parsed(spark, tmp_path, name):
    def make_member(block):
        return (
            gzip.compress(make_warc_record(block), 0)
            if name.endswith(".gz")
            else make_warc_record(block)
        )

    # The last embedded record has a truncated trailer, so the next real record appears to follow it.
    blocks = [
        b"first",
        make_member(b"inner") * 20,
        b"",
        make_member(b"inner")[:-4],
        b"WARC/1.0\r\n" * 50,
    ]
    members = [make_member(block) for block in blocks * 3]
    (tmp_path / name).write_bytes(b"".join(members))
    (tmp_path / "empty.warc").touch()
    rows = read_warc(spark, str(tmp_path), split_bytes=97).orderBy("offset").collect()
    assert [row.payload for row in rows] == blocks * 3
    assert [row.offset for row in rows] == [
        sum(map(len, members[:i])) for i in range(15)
    ]
    assert rows[0].file == name and rows[0].headers["note"] == "two lines"


@pytest.mark.parametrize(
    "tail", [b"junk" + make_warc_record(b"after"), make_warc_record(b"cut short")[:-7]]
)
def test_corrupt_or_truncated_archive_raises(spark, tmp_path, tail):
    (tmp_path / "broken.warc").write_bytes(make_warc_record(b"fine") + tail)
    with pytest.raises(
        PythonException, match=f"damaged at byte {len(make_warc_record(b'fine'))}"
    ):
        read_warc(spark, str(tmp_path), split_bytes=60).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)).count() == 0
    )
    assert index_pages(read_warc(spark, str(tmp_path))).count() == 0


def test_sample_page_index_matches_sql(spark, sample_dir):
    expected = run_sql(PAGE_INDEX_SQL, sample_dir, "pages")
    assert_same_rows(warc_round_trip(spark, sample_dir), expected)
