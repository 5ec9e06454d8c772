"""Read and write spreadsheet-compatible CSV: UTF-8, a header row, CRLF line endings and quotes escaped by doubling.

Spark's built-in CSV source rewrites line breaks inside values and assumes the first line ending applies to the whole
file. This module therefore reads and writes files as text, and parses and serializes them with ``functions.csv_text``.
"""

import csv
import io
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platbook.functions.csv_text import csv_line, csv_records, csv_values
from platbook.operators.columns import quoted, with_columns_once
from platbook.operators.sizing import lookup_join
from platbook.sources.files import (
    SUCCESS_MARKER_SETTING,
    iter_file_sizes,
    literally,
    glob_paths,
    rename,
    write_small_file,
)
from platbook.sources.workspace import checkpoint

# Each output file is read back as a single value, so this limit bounds the size of the read task.
ROWS_PER_FILE = 100_000
# External files up to this size are read as a single value. Larger ones are read in parallel, in chunks of lines.
WHOLE_FILE_BYTES = 16 << 20
LINES_PER_CHUNK = 4096
# Records from CSV text above this size are repartitioned before their fields are parsed.
REPARTITION_THRESHOLD_BYTES = 1 << 20

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write CSV files to a new directory, then its ``_SUCCESS`` marker. An empty DataFrame still produces a header."""
    csv.writer(header_buffer := io.StringIO()).writerow(frame.columns)
    spark = frame.sparkSession
    header = header_buffer.getvalue()
    # The lower 33 bits of this ID are the row index within the partition, which matches the writer's row count.
    is_first_in_file = F.monotonically_increasing_id() % (1 << 33) % ROWS_PER_FILE == 0
    line = csv_line(F.col(quoted(name)).cast("string") for name in frame.columns)
    writer = frame.select(
        F.concat(F.when(is_first_in_file, header).otherwise(""), line)
    ).write
    writer.options(
        maxRecordsPerFile=ROWS_PER_FILE, **{SUCCESS_MARKER_SETTING: False}
    ).text(folder, lineSep="\r\n")
    for path in glob_paths(spark, f"{literally(folder)}/part-*.txt"):
        if not any(iter_file_sizes(spark, path)):
            write_small_file(spark, path, header.encode())
        rename(spark, path, path.removesuffix(".txt") + ".csv")
    write_small_file(spark, f"{folder}/_SUCCESS", b"")


def read_csv(
    spark: SparkSession,
    folders: list[str],
    schema: StructType | str | None,
    *of_file: str,
) -> DataFrame:
    """Read ``write_csv`` output using ``schema``, or as string columns named by the header if ``schema`` is None.

    Empty strings are read as null, and all other values round-trip exactly. ``of_file`` adds columns as SQL
    expressions over the source file's ``_metadata``.
    """
    files = spark.read.text(folders, wholetext=True).selectExpr("value", *of_file)
    if schema is None:
        (header,) = files.select(csv_values(csv_records("value")[0])).first()
        schema = ", ".join(f"{quoted(name)} string" for name in header)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = files.select(
        *files.columns[1:], F.posexplode(csv_records("value"))
    ).filter("pos > 0")
    cast_exprs = (
        f"cast(nullif(values[{index}], '') as {field.dataType.simpleString()}) as {quoted(field.name)}"
        for index, field in enumerate(fields)
    )
    return with_columns_once(records, {"values": csv_values(F.col("col"))}).selectExpr(
        *cast_exprs, *files.columns[1:]
    )


def explode_csv_texts(
    texts: DataFrame,
    explode_rows: Callable[[DataFrame], DataFrame],
    size: Column | None = None,
) -> DataFrame:
    """Explode each ``csv_text`` into rows with a ``row_no``, repartitioning the rows of large texts.

    Each text is scanned twice, unless ``size`` provides its length without reading it.
    """
    is_large = (
        F.octet_length("csv_text") if size is None else size
    ) > REPARTITION_THRESHOLD_BYTES
    return explode_rows(texts.filter(~is_large)).union(
        explode_rows(texts.filter(is_large)).repartition("row_no")
    )


def split_csv_records(texts: DataFrame, size: Column | None = None) -> DataFrame:
    """Split each ``csv_text`` into one row per unparsed ``record``, with the file's parsed ``header``.

    ``row_no`` is 0 for the header row. A leading byte-order mark and empty lines are skipped.
    """
    file_columns = texts.drop("csv_text").columns
    records = F.array_remove(
        csv_records(F.regexp_replace("csv_text", _BYTE_ORDER_MARK, "")), ""
    ).alias("records")

    def explode_rows(df: DataFrame) -> DataFrame:
        with_header = df.select(*file_columns, records).withColumn(
            "header", csv_values(F.get("records", 0))
        )
        exploded = with_header.selectExpr(
            *file_columns, "header", "posexplode_outer(records) as (row_no, record)"
        )
        return exploded.filter("row_no is not null").selectExpr(
            *file_columns, "header", "bigint(row_no)", "record"
        )

    return explode_csv_texts(texts, explode_rows, size)


def read_csv_records(
    spark: SparkSession, paths: str | list[str], name: str = "*.[cC][sS][vV]"
) -> DataFrame:
    """Recursively read CSV files from ``paths`` in the ``split_csv_records`` format, with the source path in ``file``.

    Files may be any size and may mix CRLF, LF and CR line endings. Raises ``FileNotFoundError`` if no files match.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=name)
    files = reader.load(paths, "binaryFile")
    if not files.inputFiles():
        raise FileNotFoundError(f"There is no file named {name} in {paths}.")
    # Spark pushes file size filters down to the file listing, so each scan only creates tasks for matching files.
    size = F.col("_metadata.file_size")
    small_files = files.filter(size <= WHOLE_FILE_BYTES).select(
        _normalize_file_path(), _decode_utf8("content").alias("csv_text")
    )
    if files.filter(size > WHOLE_FILE_BYTES).rdd.getNumPartitions() == 0:
        return split_csv_records(small_files, size)
    large_file_lines = reader.text(paths, lineSep="\n").filter(size > WHOLE_FILE_BYTES)
    return split_csv_records(small_files, size).unionByName(
        _chunks_to_records(_group_lines_into_chunks(large_file_lines))
    )


def _normalize_file_path(url: str = "_metadata.file_path") -> Column:
    path = F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, r"\A(\w+):///", "$1:/").alias("file")


def _decode_utf8(content: str) -> Column:
    return F.make_valid_utf8(F.col(content).cast("string"))


def _group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Concatenate each file's consecutive lines into ``text`` chunks, with ``place`` as the sort key."""
    numbered = lines.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.concat(_decode_utf8("value"), F.lit("\n")).alias("text"),
    )
    chunks = numbered.groupBy(
        "file_path", F.expr(f"struct(block, line div {LINES_PER_CHUNK}) as place")
    )
    text = F.expr(
        "array_join(sort_array(collect_list(struct(line, text))).text, '') as text"
    )
    return chunks.agg(text).select(_normalize_file_path("file_path"), "place", "text")


def _split_chunk(in_quotes: Column) -> Column:
    """Split a chunk into records, given its initial quote state.

    An appended ``x`` sentinel becomes a separate record only if the chunk ends outside quotes.
    """
    return F.array_remove(
        csv_records(F.concat(F.when(in_quotes, '"').otherwise(""), "text", F.lit("x"))),
        "",
    )


def _chunks_to_records(chunks: DataFrame) -> DataFrame:
    """Split chunks into records, reassembling those that span chunk boundaries.

    Whether a chunk starts inside a quoted value depends on all preceding chunks, so each is first parsed for both
    initial states. A window over just the parse summaries of each file then resolves the actual state.
    """

    def summarize_chunk(in_quotes: bool) -> Column:
        def summarize_fragments(fragments: Column) -> Column:
            ends_in_quotes = F.element_at(fragments, -1) != "x"
            records_started = (
                F.size(fragments) - int(in_quotes) - (~ends_in_quotes).cast("int")
            )
            return F.struct(
                ends_in_quotes.alias("open"), records_started.alias("begun")
            )

        return F.transform(
            F.array(_split_chunk(F.lit(in_quotes))), summarize_fragments
        )[0]

    chunks = checkpoint(
        chunks.withColumns(
            {"outside": summarize_chunk(False), "inside": summarize_chunk(True)}
        )
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A chunk preserves the quote state, toggles it, or resets it to a value independent of the initial state.
    toggle_count = F.count_if(F.expr("outside.open and not inside.open")).over(
        preceding_window
    )
    last_reset = F.last(
        F.expr("if(outside.open = inside.open, int(outside.open) + flips, null)"), True
    ).over(preceding_window)
    chunk_states = (
        chunks.drop("text")
        .withColumn("flips", toggle_count)
        .withColumn("in_quotes", (F.zeroifnull(last_reset) + F.col("flips")) % 2 == 1)
        .withColumn(
            "first",
            F.zeroifnull(
                F.sum(F.expr("if(in_quotes, inside, outside).begun")).over(
                    preceding_window
                )
            ),
        )
        .select("file", "place", "in_quotes", "first")
    )

    chunks_with_state = lookup_join(
        chunks.select("file", "place", "text"), chunk_states, ["file", "place"], "inner"
    )
    # Checkpoint the split chunks because complete and partial records are processed in separate branches.
    split_chunks = checkpoint(
        with_columns_once(
            chunks_with_state, {"pieces": _split_chunk(F.col("in_quotes"))}
        ).drop("text")
    )
    split_chunks = split_chunks.withColumn("last", F.size("pieces") - 1)
    fragments = split_chunks.selectExpr(
        "file",
        "place",
        "first",
        "last",
        "in_quotes",
        "posexplode(pieces) as (at, piece)",
    )
    fragments = fragments.filter("at < last or piece != 'x'").selectExpr(
        "*", "first + at - int(in_quotes) as row_no"
    )

    # Process headers with the few partial records so that the header lookup does not rescan all records.
    is_partial_or_header = F.expr("in_quotes and at = 0 or at = last or row_no = 0")
    unpadded_fragment = F.expr(
        "substring(left(piece, length(piece) - int(at = last)), 1 + int(in_quotes and at = 0))"
    )
    record_expr = F.expr(
        "array_join(sort_array(collect_list(struct(place, piece))).piece, '') as record"
    )
    reassembled = checkpoint(
        fragments.filter(is_partial_or_header)
        .withColumn("piece", unpadded_fragment)
        .groupBy("file", "row_no")
        .agg(record_expr)
    )
    records = (
        fragments.filter(~is_partial_or_header)
        .selectExpr("file", "row_no", "piece as record")
        .union(reassembled)
    )
    header = csv_values(F.regexp_replace("record", _BYTE_ORDER_MARK, "")).alias(
        "header"
    )
    return lookup_join(
        records, reassembled.filter("row_no = 0").select("file", header), ["file"]
    )
