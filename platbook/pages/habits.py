"""Profile accepted pages to learn each field's typical format and location, and the names the site uses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.cells import cell_at, column_count
from platbook.operators.sizing import SizedFrame, checkpoint_and_measure
from platbook.pages.fields import (
    ASSESSMENTS,
    BILLING,
    PROPERTY,
    Field,
    field_cell,
    field_column,
    field_error,
)
from platbook.sources.workspace import checkpoint

# Minimum share of accepted pages for, respectively, a field's dominant label or caption, a common name, and a
# plausible position or value shape. These thresholds also bound the profile size regardless of the page count.
DOMINANT_SHARE = 0.6
COMMON_SHARE = 0.05
PLAUSIBLE_SHARE = 0.001
# A word is part of a label if it follows the label's first word in at least this share of the cells at one position.
LABEL_SHARE = 0.9

CAPTIONED_PANELS = (ASSESSMENTS, BILLING)


def normalize_name(text: Column | str) -> Column:
    """Normalize a title, header, caption or label to lowercase, space-separated words."""
    return F.lower(F.trim(F.regexp_replace(text, r"\P{L}++", " ")))


def value_shape(value: Column | str) -> Column:
    """Return a value's format pattern: ``9`` for a number, ``A`` for uppercase words, ``a`` for lowercase letters."""
    digits_masked = F.regexp_replace(value, r"[0-9]++(?:,[0-9]++)*+", "9")
    return F.regexp_replace(
        F.regexp_replace(digits_masked, r"\p{Ll}++", "a"),
        r"\p{Lu}++(?: \p{Lu}++)*+",
        "A",
    )


def column_position(column_index: Column, width: Column) -> Column:
    """Format a column's position. The table width is included because an added column shifts those after it."""
    return F.concat_ws(" of ", column_index, width)


def reading(field: Field) -> Column:
    """Return a struct of a field's standard extraction result and its context. Requires ``fields.with_fields``."""
    panel = F.col(field.panel)
    null_string = F.lit(None).cast("string")
    return F.struct(
        F.lit(field.name).alias("field"),
        F.col(field.name).alias("value"),
        field_error(field).isNotNull().alias("failed"),
        (field_cell(field) if field.panel == PROPERTY else null_string).alias(
            "labelled_cell"
        ),
        (
            cell_at(panel, 0, field.row)
            if field.panel in CAPTIONED_PANELS
            else null_string
        ).alias("caption"),
        column_position(field_column(field), column_count(panel)).alias("place"),
    )


def learn_field_profiles(accepted_pages: DataFrame) -> SizedFrame:
    """Build one profile row per field from pages with ``panels`` and ``readings`` (one ``reading`` per field).

    A profile contains the dominant text before the value in its cell (``usual_lead_in``) and the dominant row caption
    (``usual_caption``), if any, the plausible column positions (``places``), the counts of plausible value patterns
    (``shapes``), and the site-wide ``labels`` and other common names (``familiar``).
    """
    page_count = accepted_pages.count()
    profiles = checkpoint(_profile_fields(accepted_pages, page_count))
    labels = profiles.select(normalize_name("usual_lead_in").alias("name")).union(
        _infer_cell_labels(accepted_pages, page_count)
    )
    vocabularies = {
        "labels": labels,
        "familiar": _find_common_names(accepted_pages, page_count),
    }
    vocabulary_cols = {
        kind: names.agg(F.collect_set("name")).scalar()
        for kind, names in vocabularies.items()
    }
    return checkpoint_and_measure(profiles.withColumns(vocabulary_cols))


def _profile_fields(accepted_pages: DataFrame, page_count: int) -> DataFrame:
    prefix = F.expr(
        "rtrim(if(value = '', labelled_cell, left(labelled_cell, instr(labelled_cell, value) - 1)))"
    )
    is_dominant = f"count >= {DOMINANT_SHARE * page_count}"
    return (
        accepted_pages.select(F.inline("readings"))
        .select(
            "field",
            prefix.alias("lead_in"),
            "caption",
            "place",
            value_shape("value").alias("shape"),
        )
        .unpivot("field", None, "cue", "seen")
        .groupBy("field", "cue", "seen")
        .count()
        .filter(F.col("count") >= PLAUSIBLE_SHARE * page_count)
        .withColumn("known", F.isnotnull("seen"))
        .groupBy("field")
        .agg(
            F.expr(
                f"max(seen) filter (where cue = 'lead_in' and {is_dominant}) as usual_lead_in"
            ),
            F.expr(
                f"max(seen) filter (where cue = 'caption' and {is_dominant}) as usual_caption"
            ),
            F.expr("collect_list(seen) filter (where cue = 'place') as places"),
            F.expr(
                "map_from_entries(collect_list((seen, count)) filter (where cue = 'shape' and known)) as shapes"
            ),
        )
    )


def _find_common_names(accepted_pages: DataFrame, page_count: int) -> DataFrame:
    """Return the normalized titles, headers and captions that meet the ``COMMON_SHARE`` threshold."""
    names_sql = "if(header is null, array(title), concat(array(title), header, transform(rows, cells -> cells[0])))"
    text_counts = (
        accepted_pages.select(F.inline("panels"))
        .selectExpr(f"explode({names_sql}) as text")
        .groupBy("text")
        .count()
    )
    name_counts = text_counts.groupBy(normalize_name("text").alias("name")).agg(
        F.sum("count").alias("count")
    )
    return name_counts.filter(
        (F.col("count") >= COMMON_SHARE * page_count) & (F.col("name") != "")
    ).select("name")


def _infer_cell_labels(accepted_pages: DataFrame, page_count: int) -> DataFrame:
    """Infer labels in headerless tables from the leading words shared by nearly all cells at the same position."""
    position_cols = ["title", "row_no", "col_no"]
    cells = (
        accepted_pages.select(F.inline("panels"))
        .filter("header is null")
        .selectExpr("title", "posexplode(rows) as (row_no, cells)")
        .selectExpr("title", "row_no", "posexplode(cells) as (col_no, cell)")
    )
    words = F.split(
        normalize_name(F.regexp_substr("cell", F.lit(r"\A\P{N}++"))), " "
    ).alias("words")
    prefix_sql = "explode(transform(words, (word, at) -> array_join(slice(words, 1, at + 1), ' '))) as name"
    prefixes = (
        cells.groupBy(*position_cols, words)
        .count()
        .selectExpr(*position_cols, "words[0] as first", "count", prefix_sql)
    )
    prefix_counts = prefixes.groupBy(*position_cols, "first", "name").agg(
        F.sum("count").alias("count")
    )
    prefix_counts = prefix_counts.filter(
        (F.col("count") >= COMMON_SHARE * page_count) & (F.col("name") != "")
    )
    share = F.col("count") / F.max("count").over(
        Window.partitionBy(*position_cols, "first")
    )
    stable_prefixes = prefix_counts.withColumn("share", share).filter(
        F.col("share") >= LABEL_SHARE
    )
    return (
        stable_prefixes.groupBy(*position_cols, "first")
        .agg(F.max("name").alias("name"))
        .select("name")
    )
