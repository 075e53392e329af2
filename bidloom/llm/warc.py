"""Write web pages as WARC archives, and read archives that may be partially corrupt.

All I/O uses Spark's built-in readers and writers, so any file system available to the cluster is
supported, and output from failed or duplicate task attempts is never visible.
"""

import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidloom.llm.arrays import SLICE_BYTES
from bidloom.llm.columns import sanitize_text, with_arrow_columns
from bidloom.llm.warc_format import (
    CorruptRange,
    format_digest,
    format_record,
    gzip_member,
    recover_records,
    split_block,
)
from bidloom.operators.skew import task_count
from bidloom.sources.storage import change_file_extensions

PAGE_ID_FIELD = "page-id"
REFERS_TO_PAGE_FIELD = "refers-to-page-id"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_MAX_BATCH_ROWS = 4096


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    records_per_file: int = 5000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page (page_id, url, html) to a new directory of .warc.gz files.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id gets the
    response record and the others get revisit records. Null html becomes an empty payload, and a
    null url becomes about:blank. Null ids sort lowest; duplicate rows produce identical records.
    """
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    warc_date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_gzip_members(
        payloads: pa.Array, page_keys: pa.Array, originals: pa.Array
    ) -> list:
        rows = zip(payloads.to_pylist(), page_keys.to_pylist(), originals.to_pylist())
        return [
            [
                _strip_line_terminator(
                    gzip_member(_format_page_record(*row, warc_date))
                )
                for row in rows
            ]
        ]

    is_revisit = ~F.col("page.page_id").eqNullSafe(F.col("original.page_id"))
    revisit_target = F.when(
        is_revisit & (F.length("payload") >= min_revisit_bytes), F.col("original")
    )
    input_cols = F.col("payload"), F.col("page"), revisit_target
    lines = with_arrow_columns(
        _with_originals(pages), build_gzip_members, "line binary", *input_cols
    )
    writer = lines.select(F.col("line").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    change_file_extensions(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives at a path or glob, returning one row per valid record or corrupt range.

    Every row has the file `path` and `start` and `end` byte offsets. Records have `headers` with
    lowercase names, `http_head` and `payload`. Corrupt ranges instead have `damage`, the name of
    the failed check. Empty files produce no rows. Each task loads one whole file at a time, so
    files must be under 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_recover_archive_batches, from_arrow_schema(_ENTRY_SCHEMA))


def get_valid_records(entries: DataFrame) -> DataFrame:
    """Return the valid records from the output of `read_archives`."""
    return entries.where(F.col("damage").isNull()).drop("damage")


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges from the output of `read_archives`."""
    return entries.where(F.col("damage").isNotNull()).select(
        "path", "start", "end", "damage"
    )


def declared_payload_bytes() -> Column:
    """Extract the HTTP Content-Length, which revisit records declare without storing the payload."""
    return F.regexp_extract(
        "http_head", r"(?im)^content-length: *([0-9]+)", 1
    ).try_cast("long")


def _with_originals(pages: DataFrame) -> DataFrame:
    """Join each `page` to the `original` page for its `payload`, salting to reduce data skew."""
    salt = F.pmod(F.hash("page_id", "url"), F.lit(task_count(pages.sparkSession)))
    salted_df = pages.select(
        F.struct("page_id", "url").alias("page"),
        sanitize_text("html").cast("binary").alias("payload"),
        salt.alias("salt"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals_by_salt = salted_df.groupBy("digest", "salt").agg(
        F.max("page").alias("original")
    )
    global_original = F.max("original").over(Window.partitionBy("digest"))
    return salted_df.join(
        originals_by_salt.withColumn("original", global_original), ["digest", "salt"]
    )


def _format_page_record(
    payload: bytes, page: dict, revisit_target: dict | None, warc_date: str
) -> bytes:
    digest = format_digest(payload)

    def make_record_id(page_key: dict) -> str:
        name = f"{page_key['page_id']} {_target_uri(page_key)} {digest} {warc_date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "revisit" if revisit_target else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    http_head = _HTTP_HEAD.format(len(payload)).encode()
    if not revisit_target:
        return format_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(revisit_target),
        "WARC-Refers-To-Target-URI": _target_uri(revisit_target),
        "WARC-Refers-To-Date": warc_date,
        REFERS_TO_PAGE_FIELD: revisit_target["page_id"],
    }
    return format_record(headers | revisit_headers, http_head)


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _strip_line_terminator(member: bytes) -> bytes:
    """Strip a gzip member's final NUL byte, which Spark's text writer restores as the line separator.

    This is the most significant byte of the uncompressed size. It is nonzero for records of 16 MiB
    or more, so an empty member is appended to supply the NUL.
    """
    return (member if member[-1] == 0 else member + gzip_member(b""))[:-1]


def _recover_archive_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for entry in recover_records(content.as_py()):
                row = {"path": path, "start": entry.start, "end": entry.end}
                if isinstance(entry, CorruptRange):
                    row["damage"] = entry.reason
                else:
                    row["headers"] = entry.headers
                    row["http_head"], row["payload"] = split_block(entry)
                    buffered_bytes += len(entry.block)
                rows.append(row)
                if buffered_bytes >= SLICE_BYTES or len(rows) == _MAX_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
