"""Read and write Zstandard WARC archives: a dictionary followed by one frame per record."""

import io
from collections.abc import Iterator, Sequence
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm import warc_format as warc
from tallyrank.llm.documents import deduplicate_by_key
from tallyrank.llm.tasks import arrow_schema, find_hot_keys, lookup, slice_by_text_size
from tallyrank.sources.filesystem import Location
from tallyrank.sources.scratch import temporary_table
from tallyrank.sources.tables import require_path_absent

PAGE_URN = "urn:tallyrank:page:"

_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

WHOLE_FILE_BYTES = 32 << 20
_BATCH_BYTES = 4 << 20
_DICTIONARY_BYTES = 32 << 10
_SAMPLE_BYTES = 8 << 10

_DECODED_SCHEMA = (
    "archive string, offset bigint, headers map<string, string>, payload binary, "
    "payload_digest string, error string"
)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Read ``*.warc.zst`` archives from a directory, file or glob, with one row per record.

    The columns are ``archive``, ``offset`` (of the frame), ``record_type``, ``record_id``,
    ``target_uri``, ``refers_to``, all ``headers`` keyed by lower-case name, and the raw
    ``payload`` with its ``payload_bytes`` and base32 SHA-1 ``payload_digest``.

    A frame that is corrupt, too large or not exactly one valid record produces a row with only its
    location and an ``error``, or fails the read if ``strict``. Empty archives produce no rows.

    Spark loads small archives in full. Larger ones are streamed through PyArrow's file systems,
    so a task holds only one batch of records in memory regardless of archive size.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(path)
    )
    is_small = F.col("length") <= WHOLE_FILE_BYTES
    small = files.where(is_small)
    large = files.where(~is_small).drop("content")
    output_schema = arrow_schema(_DECODED_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                with _open_archive(name, content) as archive:
                    for rows in _batch_records(
                        name, warc.read_records(archive, max_record_bytes)
                    ):
                        yield pa.RecordBatch.from_pylist(rows, output_schema)

    archives = small.unionByName(large, allowMissingColumns=True).select(
        "path", "content"
    )
    records = archives.mapInArrow(decode, _DECODED_SCHEMA)
    if strict:
        error_message = "format_string('%s at byte %d: %s', archive, offset, error)"
        records = records.where(f"assert_true(error IS NULL, {error_message}) IS NULL")
    return records.selectExpr(
        "archive",
        "offset",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-target-uri'] AS target_uri",
        "headers['warc-refers-to'] AS refers_to",
        "headers",
        "payload",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "error",
    )


def resolve_revisits(
    records: DataFrame,
    columns: Sequence[str] = ("payload", "payload_bytes", "payload_digest"),
) -> DataFrame:
    """Populate the ``columns`` of each revisit record from the record that it refers to.

    The columns are null if that record is missing. ``records`` should be materialized.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        records.where(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max(F.struct(*columns)).alias("original"))
        .select("refers_to", "original.*")
    )
    revisits = lookup(
        records.where(is_revisit).drop(*columns), originals, "refers_to", "left"
    )
    return records.where(~is_revisit).unionByName(revisits)


def write_archives(
    pages: DataFrame,
    path: str,
    date: str,
    min_revisit_bytes: int = 0,
    dictionary_pages: int = 500,
    level: int = 3,
) -> None:
    """Write ``(page_id, url, html)`` to a new directory, with one archive per task.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of
    at least ``min_revisit_bytes``, the largest id becomes the response record and the others become
    revisit records. ``date`` is the capture timestamp, such as ``2024-02-12T00:00:00Z``. The
    compression dictionary is trained on at most ``dictionary_pages`` pages.

    Pages with a null id are dropped, and the rest are deduplicated by id. A missing URL falls back
    to a URN built from the id. Other columns are ignored, and empty input produces an archive
    without records.
    """
    spark = pages.sparkSession
    require_path_absent(spark, path)
    payloads = deduplicate_by_key(
        pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload"),
        "page_id",
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    dictionary = _train_dictionary(payloads, date, dictionary_pages)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        encoder = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
        compressed_dict = zstandard.compress(dictionary)
        yield _frames_to_text_row(
            [warc.skippable_frame(warc.DICTIONARY_MAGIC, compressed_dict)]
        )
        for batch in batches:
            for rows in slice_by_text_size(batch, batch["payload"]):
                yield _frames_to_text_row(
                    [
                        encoder.compress(_build_record(date, **row))
                        for row in rows.to_pylist()
                    ]
                )

    duplicates = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    with temporary_table(duplicates) as responses:
        joined = find_hot_keys(responses, "content", "n_pages").join(
            payloads, responses, "left"
        )
        lines = joined.drop("content", "n_pages").mapInArrow(encode, "line binary")
        lines.selectExpr("string(line)").write.option("maxRecordsPerFile", 0).text(path)
    output_dir = Location(spark, path)
    for name in output_dir.names():
        if name.startswith("part-"):
            (output_dir / name).rename(name.removesuffix(".txt") + _SUFFIX)


def _frames_to_text_row(frames: list[bytes]) -> pa.RecordBatch:
    """Pack frames into one row for Spark's text writer, which commits safely on any file system.

    The newline that it appends becomes the content of a skippable frame, which readers ignore.
    """
    padding = warc.skippable_frame(warc.SKIPPABLE_MAGIC, b"\n")
    return pa.record_batch({"line": [b"".join([*frames, padding[:-1]])]})


def _build_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    response_id: int | None = None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{PAGE_URN}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            url or f"{PAGE_URN}{page_id}", safe="%:/?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{warc.sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if response_id in (None, page_id):
        return warc.format_record(fields, _HTTP_HEADER + payload)
    fields["WARC-Type"] = "revisit"
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = f"<{PAGE_URN}{response_id}>"
    return warc.format_record(fields, _HTTP_HEADER)


def _train_dictionary(payloads: DataFrame, date: str, n_pages: int) -> bytes:
    """Train a compression dictionary, adding empty records so there are always enough samples."""
    prefixes = payloads.select(
        "page_id", "url", F.substring("payload", 1, _SAMPLE_BYTES)
    )
    samples = [_build_record(date, *page) for page in prefixes.take(n_pages)]
    samples += [_build_record(date, page_id, None, b"", 0) for page_id in range(100)]
    return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8).as_bytes()


def _open_archive(name: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_buffer())
    filesystem, path = FileSystem.from_uri(
        quote(name, safe=":/@").replace("s3a://", "s3://", 1)
    )
    return io.BufferedReader(filesystem.open_input_file(path), _BATCH_BYTES)


def _batch_records(name: str, records: Iterator[dict]) -> Iterator[list[dict]]:
    rows, batch_bytes = [], 0
    for record in records:
        payload = record.get("payload")
        digest = None if payload is None else warc.sha1_base32(payload)
        rows.append({**record, "archive": name, "payload_digest": digest})
        batch_bytes += len(payload or b"") + 1024
        if batch_bytes >= _BATCH_BYTES:
            yield rows
            rows, batch_bytes = [], 0
    yield rows
