"""Read and write web archives (WARC 1.1, ISO 28500), deduplicating payloads with revisit records.

All functions work on DataFrames with the columns in ``RECORD_COLUMNS``. Duplicate detection shuffles only headers by
payload digest, after map-side aggregation. File I/O goes through Spark's readers and writers, so any file system is
supported and a retried task leaves no partially written archive.
"""

import gzip
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.operators.bloom import bloom_lookup_join
from platbook.operators.columns import with_columns_once
from platbook.operators.sizing import lookup_join, checkpoint_and_measure
from platbook.sources.files import literally, glob_paths, rename
from platbook.sources.workspace import checkpoint

# Maps column names to the WARC header fields that store them.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "page_id": "X-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
RECORD_COLUMNS = [*FIELDS, "http_headers", "payload"]
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
BATCH_BYTES = 4 << 20

_BLANK_LINE = b"\r\n\r\n"


def sha1_digest(content: Column) -> Column:
    """Return the SHA-1 digest in WARC format: ``sha1:`` followed by 32 Base32 characters."""

    def to_base32(digest: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(digest, pos, 10), 16, 32), 8, "0")
                for pos in (1, 11, 21, 31)
            )
        )

    digits = F.transform(F.array(F.sha1(content)), to_base32)[0]
    encoded = F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )
    return F.concat(F.lit("sha1:"), encoded)


def build_response_records(
    pages: DataFrame, *, date: Column | None = None
) -> DataFrame:
    """Build a response record per row of ``pages`` (``page_id``, ``url``, ``html``), with an ISO 8601 string ``date``.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Whitespace and control characters in
    URLs are percent-encoded to prevent header injection. The record id is derived from the other fields, so duplicate
    rows produce identical records. Each page is one record regardless of size. Other columns are ignored, and an empty
    input produces no records and, when written, an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    http_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    escaped = F.expr(
        "array_join(transform(split(url, ''), c -> if(ascii(c) > 32, c, printf('%%%02X', ascii(c)))), '')"
    )
    url = F.when(F.col("url").rlike(r"[\x00-\x20]"), escaped).otherwise(F.col("url"))
    records = pages.select(
        F.lit("response").alias("record_type"),
        F.coalesce(F.lit(date).cast("string"), F.lit(UNKNOWN_DATE)).alias("date"),
        F.coalesce(url, F.lit("about:blank")).alias("target_uri"),
        F.col("page_id").cast("long"),
        *(
            F.lit(None).cast("string").alias(name)
            for name in FIELDS
            if name.startswith("refers_to")
        ),
        F.format_string(http_template, F.octet_length(payload))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )
    with_digest = with_columns_once(
        records, {"payload_digest": sha1_digest(F.col("payload"))}
    )
    record_id = _record_id(
        F.to_json(F.struct("page_id", "target_uri", "date", "payload_digest"))
    )
    return with_digest.withColumn("record_id", record_id).select(*RECORD_COLUMNS)


def deduplicate(records: DataFrame, *, min_bytes: int = 0) -> DataFrame:
    """Keep one response per payload of at least ``min_bytes`` and convert its duplicates to revisit records.

    The original is the response with the lowest ``page_id`` (nulls last), then the earliest date. Duplicate responses
    lose their payload and get a new id, and every revisit, existing or new, references the original. Revisits with no
    matching response are left unchanged, as are exact copies of the original row. ``records`` is scanned twice.
    """
    headers = checkpoint(_select_headers(records))
    duplicates = _join_originals(headers, "inner").filter(
        "record_id != original.record_id"
    )
    duplicates = checkpoint_and_measure(
        duplicates.filter(f"record_type = 'revisit' or payload_bytes >= {min_bytes}")
    )
    revisit_id = _record_id(F.concat("record_id", "original.record_id"))
    revisits = duplicates.frame.withColumns(
        {
            "record_type": F.lit("revisit"),
            "record_id": F.when(
                F.col("record_type") == "revisit", F.col("record_id")
            ).otherwise(revisit_id),
            "refers_to_id": F.col("original.record_id"),
            "refers_to_uri": F.col("original.target_uri"),
            "refers_to_date": F.col("original.date"),
            "payload": F.lit(None).cast("binary"),
        }
    )
    unchanged = bloom_lookup_join(
        records,
        duplicates.frame.select("record_id").distinct(),
        ["record_id"],
        "left_anti",
    )
    return unchanged.select(*RECORD_COLUMNS).unionByName(
        revisits.select(*RECORD_COLUMNS)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return all record headers with ``payload_bytes`` and, for revisits, the ``original`` response.

    Both columns are null for a revisit whose payload is not in ``records``.
    """
    resolved = _join_originals(checkpoint(_select_headers(records)), "left")
    original = F.when(F.col("record_type") == "revisit", F.col("original"))
    payload_bytes = F.coalesce("payload_bytes", original["payload_bytes"])
    return resolved.select(
        *FIELDS, payload_bytes.alias("payload_bytes"), original.alias("original")
    )


def write_archives(records: DataFrame, output_dir: str) -> None:
    """Write one ``.warc.gz`` file per partition to a new directory, compressing each record separately."""

    @F.arrow_udf("binary")
    def compress(serialized: pa.Array) -> pa.Array:
        return pa.array(
            [_gzip_member(record.as_py()) for record in serialized], pa.binary()
        )

    block = F.concat(
        *(F.coalesce(part, F.lit(b"")) for part in ("http_headers", "payload"))
    )
    header_fields = {
        **{field: F.col(name) for name, field in FIELDS.items()},
        "WARC-Profile": F.when(F.col("record_type") == "revisit", REVISIT_PROFILE),
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    lines = (
        F.concat(F.lit(f"{field}: "), value.cast("string"))
        for field, value in header_fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    serialized = records.select(
        F.concat(header, F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE)).alias("text")
    )
    # Spark has no writer for raw bytes, but its text writer copies them unchanged and only adds the separator.
    serialized.select(compress("text").cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    for path in glob_paths(records.sparkSession, f"{literally(output_dir)}/part-*.txt"):
        rename(records.sparkSession, path, path.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read responses and revisits from all ``.warc.gz`` files under ``input_dir``, including those from other tools.

    Each file is streamed by one task. Malformed records are returned as rows of type ``damaged``, with the raw bytes
    as the payload; corrupt gzip data fails the read. Missing payload digests are computed.
    """
    reader = spark.read.options(
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
        lineSep=_BLANK_LINE.decode(),
    )
    chunks = reader.text(literally(input_dir)).selectExpr(
        "xxhash64(_metadata.file_path) as file", "binary(value)"
    )
    raw_records = chunks.mapInArrow(
        _parse_record_batches, "header string, http_headers binary, payload binary"
    )

    def extract_field(name: str) -> Column:
        return F.get(
            F.regexp_extract_all("header", F.lit(rf"(?i)\r\n{name}:[ \t]*([^\r]*)")), 0
        )

    records = raw_records.withColumns(
        {name: extract_field(field) for name, field in FIELDS.items()}
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    records = records.withColumns(
        {
            "record_type": F.coalesce("record_type", F.lit("damaged")),
            "page_id": F.col("page_id").try_cast("long"),
            "payload_digest": F.coalesce(
                "payload_digest", F.when(~is_revisit, sha1_digest(F.col("payload")))
            ),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )
    return records.filter("record_type in ('response', 'revisit', 'damaged')").select(
        *RECORD_COLUMNS
    )


def _record_id(name: Column) -> Column:
    """Return a deterministic, name-based UUID."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _select_headers(records: DataFrame) -> DataFrame:
    payload_bytes = F.when(
        F.col("record_type") == "response", F.octet_length("payload").cast("long")
    )
    return records.select(*FIELDS, "http_headers", payload_bytes.alias("payload_bytes"))


def _join_originals(headers: DataFrame, how: str) -> DataFrame:
    """Join headers that share a payload digest to the first response with that digest."""
    order = F.struct(
        F.isnull("page_id").alias("no_id"),
        "page_id",
        "date",
        "record_id",
        "target_uri",
        "payload_bytes",
    )
    first_response = F.min(
        F.when(F.col("record_type") == "response", order)
    ).dropFields("no_id")
    originals = headers.groupBy("payload_digest").agg(
        first_response.alias("original"), F.count("*").alias("records")
    )
    return lookup_join(
        headers,
        originals.filter("records > 1").drop("records"),
        ["payload_digest"],
        how,
    )


def _gzip_member(data: bytes) -> bytes:
    """Compress ``data`` as a gzip member, omitting the final zero byte, which the writer's separator restores.

    A member ends with its uncompressed length, whose last byte can be nonzero from 16 MB up. In that case an empty
    member is appended.
    """
    member = gzip.compress(data, compresslevel=3, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[str | None, bytes, bytes]]:
    """Yield the WARC header, HTTP headers and payload of each record in a file that was split on blank lines."""
    buffer, header, length = bytearray(), None, 0
    for chunk in chunks:
        buffer += chunk + _BLANK_LINE
        while buffer and (header is None or len(buffer) >= length + len(_BLANK_LINE)):
            if header is None:
                raw_header, _, buffer = buffer.lstrip(b"\r\n").partition(_BLANK_LINE)
                raw_length = (
                    raw_header.lower()
                    .partition(b"\r\ncontent-length:")[2]
                    .partition(b"\r")[0]
                    .strip()
                )
                if raw_header.startswith(b"WARC/") and raw_length.isdigit():
                    header = bytes(raw_header)
                    length = int(raw_length)
                elif raw_header:
                    yield None, b"", bytes(raw_header)
            else:
                block = bytes(buffer[:length])
                buffer = buffer[length + len(_BLANK_LINE) :]
                http, sep, payload = (
                    block.partition(_BLANK_LINE)
                    if block.startswith(b"HTTP/")
                    else (b"", b"", block)
                )
                yield header.decode(errors="replace"), http + sep, payload
                header = None
    if header is not None:
        yield None, b"", header + _BLANK_LINE + buffer[: -len(_BLANK_LINE)]


def _parse_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"header": pa.string(), "http_headers": pa.binary(), "payload": pa.binary()}
    )
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    buffer, buffered_bytes = [], 0
    for _, file_rows in groupby(rows, key=lambda row: row[0]):
        for record in _parse_records(chunk for _, chunk in file_rows):
            buffer.append(record)
            if (
                buffered_bytes := buffered_bytes + len(record[2]) + 1024
            ) >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=schema)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
