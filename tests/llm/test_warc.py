"""All pages and archives in these tests are synthetic, and some are deliberately corrupted."""

import base64
import hashlib
import io
import random
import struct

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrank.errors import OutputExistsError
from tallyrank.llm import queries, warc
from tallyrank.llm.warc_format import read_records
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import read_table_rows, text, with_conflicting_columns

DATE = "2024-02-12T00:00:00Z"
PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(block=b"hello", length=None, version="WARC/1.0", extra=""):
    header = (
        f"{version}\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: {DATE}\r\n"
        f"{extra}Content-Length: {len(block) if length is None else length}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


ZSTD_DICTIONARY = zstandard.train_dictionary(
    2_000, [record(text(n, 30).encode()) for n in range(200)]
)


def make_archive(*records, dictionary=ZSTD_DICTIONARY.as_bytes()):
    compressor = zstandard.ZstdCompressor(
        dict_data=ZSTD_DICTIONARY, write_checksum=True
    )
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary
        if dictionary
        else b""
    )
    return dictionary_frame + b"".join(map(compressor.compress, records))


def read_payloads_or_errors(data, max_bytes=1 << 20):
    rows = read_records(io.BytesIO(data), max_bytes)
    return [row.get("error", row.get("payload")) for row in rows]


def make_expected_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def test_dictionaries_may_be_raw_compressed_or_absent():
    blocks = [
        b"",
        b"a" * 400_000,
        random.Random(0).randbytes(300_000),
        make_archive(record()),
    ]
    records = list(map(record, blocks))
    compressed_dictionary = zstandard.compress(ZSTD_DICTIONARY.as_bytes())
    assert read_payloads_or_errors(make_archive(*records)) == blocks
    assert (
        read_payloads_or_errors(
            make_archive(*records, dictionary=compressed_dictionary)
        )
        == blocks
    )
    assert read_payloads_or_errors(b"".join(map(zstandard.compress, records))) == blocks
    assert (
        "Dictionary mismatch"
        in read_payloads_or_errors(make_archive(record(), dictionary=None))[0]
    )


@pytest.mark.parametrize(
    ("bad", "complaint"),
    [
        (record(length=4), "Content-Length 4"),
        (record(length=6), "Content-Length 6"),
        (record(length=-5), "content-length"),
        (record() * 2, "does not fit"),
        (record()[:-2], "does not fit"),
        (record(version="WARC/9"), "version"),
        (record().replace(b"WARC-Date", b"WARC-Time"), "warc-date"),
        (record(extra="Content-Length: 5\r\n"), "content-length"),
        (record(extra="no colon\r\n"), "bad header line"),
        (record(extra=f"WARC-Block-Digest: sha1:{'A' * 32}\r\n"), "digest"),
        (record(b"a" * 9_000), "more than 5000 bytes"),
    ],
    ids=range(11),
)
def test_invalid_record_is_reported_without_affecting_adjacent_records(bad, complaint):
    before, error, after = read_payloads_or_errors(
        make_archive(record(b"1"), bad, record(b"2")), max_bytes=5_000
    )
    assert (before, after) == (b"1", b"2") and complaint in error


@given(st.data())
@settings(deadline=None)
def test_corruption_never_yields_wrong_payload_or_drops_later_records(data):
    prefix = make_archive(record(b"1"))
    archive = bytearray(make_archive(record(b"1"), record(b"2")))
    offset = data.draw(st.integers(len(make_archive()) + 1, len(prefix) - 1))
    assert isinstance(read_payloads_or_errors(prefix[:offset])[-1], str)
    archive[offset] ^= data.draw(st.integers(1, 255))
    assert [
        x for x in read_payloads_or_errors(bytes(archive)) if isinstance(x, bytes)
    ] in ([b"2"], [b"1", b"2"])


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_whole_file_and_streaming_reads_match(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", whole_file_bytes)
    valid_record = record(extra="Note: folded\r\n\tline\r\n")
    (tmp_path / "a b%.warc.zst").write_bytes(make_archive(valid_record) + b"rubbish")
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    records_df = warc.read_archives(spark, str(tmp_path))
    assert_rows(
        records_df.selectExpr(
            "offset", "headers['note']", "string(payload)", "error IS NULL"
        ),
        [
            (len(make_archive()), "folded line", "hello", True),
            (len(make_archive(valid_record)), None, None, False),
        ],
    )
    with pytest.raises(Exception, match="warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path), strict=True).count()


def test_written_archives_follow_spec_and_round_trip(spark, tmp_path):
    pages = [
        (n, f"http://a.test/{n}\r\nX: é", "tiny" if n < 3 else "longer")
        for n in range(6)
    ]
    output_dir = tmp_path / "crawl"
    warc.write_archives(
        make_df(spark, PAGES_SCHEMA, pages).coalesce(1), str(output_dir), DATE, 5
    )
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, str(output_dir), strict=True)
    )
    assert_rows(
        records_df.selectExpr("record_type", "string(payload)"),
        [("response", "tiny")] * 3
        + [("revisit", "longer")] * 2
        + [("response", "longer")],
    )
    decompressed = b""
    for data in (path.read_bytes() for path in output_dir.glob("*.warc.zst")):
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        decompressed += (
            zstandard.ZstdDecompressor(dictionary).stream_reader(data).read()
        )
        assert magic == 0x184D2A5D
    assert decompressed.count(b"WARC/1.1\r\n") == 6
    with pytest.raises(OutputExistsError):
        warc.write_archives(make_df(spark, PAGES_SCHEMA, pages), str(output_dir), DATE)


def test_handles_edge_case_rows_and_heavily_duplicated_payload(
    spark, as_if_large, tmp_path
):
    long_text = text("long", 300_000)
    pages = [
        (-1, None, None),
        (0, "", ""),
        (1, "u", long_text),
        (1, "u", long_text),
        (None, "u", "lost"),
    ]
    pages += [(n, "u", "é\r\n\r\n") for n in range(2, 500)]
    with_conflicting_columns(make_df(spark, PAGES_SCHEMA, pages)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = [
        make_expected_row(-1, None, 0),
        make_expected_row(0, ""),
        make_expected_row(1, long_text),
    ]
    expected += [
        make_expected_row(n, "é\r\n\r\n", 499 if n < 499 else None)
        for n in range(2, 500)
    ]
    assert_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_empty_input(spark, tmp_path):
    make_df(spark, PAGES_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, str(tmp_path)).collect() == []


def test_warc_round_trip_query_on_sample_data(spark, sample_dir):
    pages = read_table_rows(sample_dir, "pages", "page_id", "html")
    assert_rows(
        queries.warc_round_trip(spark, sample_dir),
        [make_expected_row(*page) for page in pages],
    )
