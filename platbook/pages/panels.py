"""Parse pages into panels (titled tables). This is the only step that processes pages in Python workers."""

from collections.abc import Collection, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from platbook.functions.cells import column_count, explode_cells, row_count
from platbook.operators.bloom import build_bloom_filter
from platbook.operators.sizing import lookup_join, checkpoint_and_measure
from platbook.pages import layout, markup
from platbook.sources.file_trees import make_content_reader

# Serialize the kernel with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(layout)
cloudpickle.register_pickle_by_value(markup)

LAYOUT_CACHE_SIZE = 4096
PAGES_PER_BATCH = 1024
# A header line that exceeds this length after span expansion does not fit in a row, and is reported as null.
MAX_VALUE_LENGTH = 1 << 28

_STRING_ARRAY_TYPE = ArrayType(StringType())
_PANEL_SCHEMA = (
    StructType()
    .add("title", StringType())
    .add("header", _STRING_ARRAY_TYPE)
    .add("rows", ArrayType(_STRING_ARRAY_TYPE))
)
_PANEL_SCHEMA.add("bounds", ArrayType(IntegerType()))


def get_markup_column(pages: DataFrame) -> str:
    """Return the markup source column: ``html`` if present, otherwise the ``path`` of a saved page not yet loaded."""
    return "html" if "html" in pages.columns else "path"


def with_panels(
    pages: DataFrame,
    titles: Collection[str] | None = None,
    *,
    thin_by: str | None = None,
) -> DataFrame:
    """Replace ``html`` with ``panels``, the page's usable panels in order (null for null HTML). Supports streaming.

    A panel is an element with the class ``panel panel-info``. Its title is the first ``h3`` in its first ``div``, and
    its table is the first one inside the element that follows the parent of that ``h3``. If ``titles`` is given, only
    panels with those titles are extracted.

    If ``thin_by`` is given, each Arrow batch is deduplicated on that column before parsing, keeping the latest
    capture. Use it when only one capture per URL or ID is needed downstream: a page that is repeatedly polled or
    redelivered is then parsed once per batch.

    Without an ``html`` column, pages are loaded from ``path`` and that column is replaced instead. Their markup never
    leaves the process that parses it.
    """
    source_col = get_markup_column(pages)
    read_files = make_content_reader() if source_col == "path" else None
    passthrough_fields = [field for field in pages.schema if field.name != source_col]
    passthrough_cols = [field.name for field in passthrough_fields]
    # Workers reuse their copy of a broadcast variable, so layouts cached in it persist across tasks.
    worker_cache = pages.sparkSession.sparkContext.broadcast({})

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        indexed_rows = pa.table(batch.select(passthrough_cols)).append_column(
            "at", [range(len(batch))]
        )
        sorted_rows = indexed_rows.sort_by(
            [("fetched_at", "ascending"), ("capture_id", "ascending")]
        )
        latest_rows = sorted_rows.group_by(thin_by, use_threads=False).aggregate(
            [("at", "last")]
        )
        return batch.take(latest_rows["at_last"].combine_chunks())

    def get_html(batch: pa.RecordBatch) -> pa.Array:
        return markup.decode_utf8(batch["content"]) if read_files else batch["html"]

    def add_panels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_layouts = worker_cache.value.setdefault(
            "layouts", lru_cache(LAYOUT_CACHE_SIZE)(layout.panel_layouts)
        )
        batches = map(deduplicate_batch, batches) if thin_by else batches
        for batch in read_files(batches) if read_files else batches:
            for start in range(0, len(batch), PAGES_PER_BATCH):
                chunk = batch.slice(start, PAGES_PER_BATCH)
                panels = markup.parse_panels(get_html(chunk), get_layouts, titles)
                yield pa.record_batch(
                    [*chunk.select(passthrough_cols).columns, panels],
                    [*passthrough_cols, "panels"],
                )

    return pages.mapInArrow(
        add_panels,
        StructType(
            [*passthrough_fields, StructField("panels", ArrayType(_PANEL_SCHEMA))]
        ),
    )


def _get_panel_shapes(pages: DataFrame) -> DataFrame:
    """Return one row per usable panel of each distinct capture, with its shape and all ``titles`` on the page."""
    shapes = F.transform(
        "panels",
        lambda panel: F.struct(
            panel["title"].alias("title"),
            panel["header"].alias("header"),
            panel["bounds"].alias("bounds"),
            row_count(panel).alias("n_rows"),
            column_count(panel).alias("n_cols"),
        ),
    )
    capture_cols = ("capture_id", "url", "fetched_at")
    # Deduplicate redelivered captures after parsing, when each page is reduced to a small amount of metadata.
    parsed_pages = with_panels(
        pages.select(*capture_cols, "html"), thin_by="capture_id"
    )
    captures = parsed_pages.select(*capture_cols, shapes.alias("shapes")).distinct()
    panels = captures.selectExpr(
        *capture_cols,
        "shapes.title as titles",
        "posexplode_outer(shapes) as (panel_pos, shape)",
    )
    return panels.filter("panel_pos is not null").select(
        *capture_cols, "titles", "panel_pos", "shape.*"
    )


def list_panels(pages: DataFrame) -> DataFrame:
    """Return one row per usable panel of each distinct capture, with its shape and whether it is last for its title."""
    is_last = (
        "array_position(reverse(titles), title) = size(titles) - panel_pos as is_last"
    )
    shape_cols = ("header is not null as has_header", "n_rows", "n_cols")
    return _get_panel_shapes(pages).selectExpr(
        "capture_id", "panel_pos", "title", is_last, *shape_cols
    )


def _get_deduplicated_panels(pages: DataFrame) -> DataFrame:
    """Return the ``panels`` of each ``capture_id``, deduplicating redelivered captures.

    Duplicates are detected from the IDs alone, and only those captures are shuffled. If there are too many duplicate
    IDs even for a Bloom filter, all pages are parsed map-side and their grids are shuffled instead of their HTML.
    """
    captures = pages.select("capture_id", "fetched_at", "html").filter(
        "html is not null"
    )
    duplicate_ids = checkpoint_and_measure(
        pages.groupBy("capture_id").count().filter("count > 1").drop("count")
    )
    if duplicate_ids.fits_broadcast():
        unique_captures, possible_duplicates = (
            lookup_join(captures, duplicate_ids, ["capture_id"], how)
            for how in ("left_anti", "left_semi")
        )
    elif bloom_filter := build_bloom_filter(
        duplicate_ids.frame, ["capture_id"], duplicate_ids.rows
    ):
        unique_captures = bloom_filter.ruled_out(captures)
        possible_duplicates = bloom_filter.possible(captures)
    else:
        return with_panels(captures, thin_by="capture_id").dropDuplicates(
            ["capture_id"]
        )
    return with_panels(
        unique_captures.union(possible_duplicates.dropDuplicates(["capture_id"]))
    )


def list_cells(pages: DataFrame) -> DataFrame:
    """Return one row per non-header grid position in each usable panel of each distinct capture."""
    panels = _get_deduplicated_panels(pages).selectExpr(
        "capture_id", "posexplode(panels) as (panel_pos, panel)"
    )
    panel_cols = (
        "capture_id",
        "panel_pos",
        "panel.title",
        "panel.header",
        "panel.bounds",
    )
    return explode_cells(
        panels.selectExpr(*panel_cols, "posexplode(panel.rows) as (row_no, cells)")
    )


def summarize_layouts(pages: DataFrame) -> DataFrame:
    """Summarize each table layout (title, headers and width) with its frequency and first and last seen times."""
    entry_sql = "concat('|', coalesce(text, ''))"
    span_sql = "coalesce(bounds[at + 1] - bounds[at], 1)"
    length_sql = f"aggregate(transform(header, (text, at) -> 1L * octet_length({entry_sql}) * {span_sql}), 0L, (a, b) -> a + b)"
    line_sql = f"substring(array_join(transform(header, (text, at) -> repeat({entry_sql}, {span_sql})), ''), 2)"
    header_line = F.expr(
        f"case when header is null then '' when {length_sql} <= {MAX_VALUE_LENGTH} then {line_sql} end"
    )
    return (
        _get_panel_shapes(pages)
        .withColumn("header_line", header_line)
        .groupBy("title", "header_line", "n_cols")
        .agg(
            F.count("*").alias("panels"),
            F.count_distinct("url").alias("urls"),
            F.min("n_rows").alias("min_rows"),
            F.max("n_rows").alias("max_rows"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
