"""Recover fields from pages with layout drift: changed titles, labels, headers or positions.

A cell matches a field if its table, row and column each either have the expected name, or are in the expected position
under a previously unseen name (see ``habits``). A known name in that position belongs to different data, so a field
that was removed from the page is reported as missing instead of being filled from an adjacent cell.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.operators.sizing import lookup_join
from platbook.pages.captures import CAPTURE_ORDER, get_latest_per_url
from platbook.pages.fields import FIELDS, first_error, with_fields
from platbook.pages.habits import (
    learn_field_profiles,
    normalize_name,
    column_position,
    reading,
    value_shape,
)
from platbook.pages.layout import PANEL_CLASS
from platbook.pages.panels import with_panels
from platbook.schema import PAGE_FIELDS
from platbook.sources.workspace import checkpoint

# Matches leading words that are formatted like a label, each with an optional trailing colon.
_LABEL_PREFIX_PATTERN = r"\A(?:(?:\p{Lu}?\p{Ll}++)?+:?+ )++"


def recover_records(pages: DataFrame) -> DataFrame:
    """Return one row per current page that was rejected, or accepted with a field read from the wrong row or with
    part of an extended label in its value.

    ``error`` is the rejection reason, if any. The sixteen fields hold best-effort values. ``recovered_fields`` lists
    the repaired fields and ``missing_fields`` lists those not found. ``status`` is ``recovered`` if no field is
    missing, ``unrecovered`` if no field was repaired, and ``partial`` otherwise.
    """
    captures = pages.select(
        "url", *CAPTURE_ORDER, _with_restyled_panels("html").alias("html")
    )
    parsed = get_latest_per_url(with_panels(captures, thin_by="url"))
    extracted = with_fields(parsed).select(
        "url",
        "capture_id",
        "panels",
        first_error().alias("error"),
        _extract_field_values(),
    )
    current = checkpoint(extracted)

    fields = current.select("url", "panels", F.inline("readings"))
    field_profiles = learn_field_profiles(current.filter("error is null"))
    profiled = lookup_join(fields, field_profiles, ["field"])
    prefix_repairs = profiled.filter(_has_label_prefix()).select(
        "url", "field", _strip_label_prefix(), F.lit(True)
    )
    return _apply_repairs(
        current,
        _select_best_candidates(
            profiled.filter("failed or caption != usual_caption")
        ).union(prefix_repairs),
    )


def _strip_label_prefix() -> Column:
    return F.regexp_replace("value", _LABEL_PREFIX_PATTERN, "")


def _has_label_prefix() -> Column:
    """Check whether stripping the prefix of a labelled ``value`` gives a much more common format for its field."""
    original_freq, stripped_freq = (
        F.try_element_at("shapes", value_shape(value))
        for value in (F.col("value"), _strip_label_prefix())
    )
    matches_prefix = F.isnotnull("usual_lead_in") & F.col("value").rlike(
        _LABEL_PREFIX_PATTERN
    )
    return F.coalesce(
        F.when(matches_prefix, stripped_freq > 2 * F.zeroifnull(original_freq)),
        F.lit(False),
    )


def _with_restyled_panels(html: Column | str) -> Column:
    """Strip extra CSS classes from panel elements so that they parse as panels.

    Their titles get a leading space, so that standard extraction skips them and they are treated as drifted.
    """
    title_prefix_pattern = r"""["'][^>]*+>\s*+(?i:<div[^>]*+>\s*+<h3[^>]*+>)"""
    return F.regexp_replace(
        html, rf"{PANEL_CLASS} [\w -]++({title_prefix_pattern})", f"{PANEL_CLASS}$1 "
    )


@cache
def _extract_field_values() -> Column:
    return F.array(*map(reading, FIELDS)).alias("readings")


def _apply_repairs(current: DataFrame, repair_attempts: DataFrame) -> DataFrame:
    """Return the pages that have repair attempts, overriding each originally extracted value with its attempt."""
    repairs = repair_attempts.groupBy("url").agg(
        F.expr("map_from_entries(collect_list(struct(field, value))) as repaired"),
        F.expr(
            "array_join(sort_array(collect_list(if(found, field, null))), ',') as recovered_fields"
        ),
        F.expr(
            "array_join(sort_array(collect_list(if(found, null, field))), ',') as missing_fields"
        ),
    )
    status = (
        F.when(F.col("missing_fields") == "", "recovered")
        .when(F.col("recovered_fields") == "", "unrecovered")
        .otherwise("partial")
    )
    field_exprs = (
        f"if(map_contains_key(repaired, '{name}'), repaired, read)['{name}'] as {name}"
        for name in PAGE_FIELDS
    )
    return (
        current.selectExpr(
            "url",
            "capture_id",
            "error",
            "map_from_arrays(readings.field, readings.value) as read",
        )
        .join(repairs.withColumn("status", status), "url")
        .selectExpr(
            "url",
            "capture_id",
            "error",
            "status",
            "recovered_fields",
            "missing_fields",
            *field_exprs,
        )
    )


def _select_best_candidates(drifted_fields: DataFrame) -> DataFrame:
    """Return a ``found`` flag and the ``value`` of the best-matching cell for each drifted field of each page."""
    cells = _get_candidate_cells(drifted_fields)
    candidates = (
        _get_header_candidates(cells)
        .unionByName(_get_label_candidates(cells))
        .withColumn("value", _extract_standard_value())
    )
    # A cell matched only by position must be in the expected table and have a known value format.
    is_valid_position_match = (
        F.col("title_named")
        & F.map_contains_key("shapes", value_shape("value"))
        & ~_has_label_prefix()
    )
    valid_candidates = candidates.filter(
        "value is not null or not wanted.required"
    ).filter(F.col("named") | is_valid_position_match)
    score_expr = "struct(title_named, named, row_named, panel_pos, -label_words, -row_no, -col_no) as merit"
    return (
        valid_candidates.selectExpr("url", "field", "value", score_expr)
        .unionByName(drifted_fields.select("url", "field"), allowMissingColumns=True)
        .groupBy("url", "field")
        .agg(
            F.max_by("value", "merit").alias("value"),
            (F.count("merit") > 0).alias("found"),
        )
    )


@cache
def _extract_standard_value() -> Column:
    """Extract the value from a cell's ``text`` using the standard parsing rule for the row's ``field``."""
    text = F.col("text")
    rules = [
        F.when(F.col("field") == field.name, field.read(text) if field.read else text)
        for field in FIELDS
    ]
    return F.coalesce(*rules)


def _is_unknown_name(text: Column | str) -> Column:
    return ~F.array_contains("familiar", F.coalesce(normalize_name(text), F.lit("")))


def _has_new_label(cell: str) -> Column:
    normalized_text = F.concat(normalize_name(cell), F.lit(" "))
    return ~F.exists(
        "labels", lambda label: normalized_text.startswith(F.concat(label, F.lit(" ")))
    )


def _get_candidate_cells(drifted_fields: DataFrame) -> DataFrame:
    """Pair each drifted field with every cell of the page's tables whose title is the expected one or is unknown."""
    field_spec_entries = ", ".join(
        f"'{field.name}', struct('{field.panel}' as title, '{field.column}' as header, {field.row} as row_no, "
        f"{field.required} as required)"
        for field in FIELDS
    )
    return (
        drifted_fields.selectExpr(
            "*",
            f"map({field_spec_entries})[field] as wanted",
            "posexplode(panels) as (panel_pos, panel)",
        )
        .withColumn(
            "title_named",
            normalize_name("panel.title") == normalize_name("wanted.title"),
        )
        .filter(F.col("title_named") | _is_unknown_name("panel.title"))
        .selectExpr("*", "panel.header", "posexplode(panel.rows) as (row_no, cells)")
        .selectExpr("*", "posexplode(cells) as (col_no, cell)")
        .withColumn(
            "in_usual_column",
            F.array_contains(
                "places", column_position(F.col("col_no"), F.size("cells"))
            ),
        )
        .withColumn("in_usual_row", F.expr("row_no = wanted.row_no"))
    )


def _get_header_candidates(cells: DataFrame) -> DataFrame:
    """Return candidate cells for fields identified by a column header and an optional row caption."""
    header = F.get("header", "col_no")
    caption = F.get("cells", 0)
    header_matches = F.lower(header).eqNullSafe(F.lower("wanted.header"))
    caption_matches = F.coalesce(
        F.lower(caption) == F.lower("usual_caption"), F.lit(False)
    )
    column_matches = header_matches | (
        F.col("in_usual_column") & _is_unknown_name(header)
    )
    row_matches = caption_matches | (
        F.col("in_usual_row") & (F.isnull("usual_caption") | _is_unknown_name(caption))
    )
    match_columns = {
        "named": header_matches,
        "row_named": caption_matches,
        "label_words": F.lit(0),
        "text": F.col("cell"),
    }
    return cells.filter(
        F.isnull("usual_lead_in") & column_matches & row_matches
    ).withColumns(match_columns)


def _get_label_candidates(cells: DataFrame) -> DataFrame:
    """Return candidate cells for fields with an inline label, rewriting ``text`` to use the expected label.

    If the label has changed, every prefix of whole words is tried as the new label.
    """
    label = F.lower(F.regexp_replace("usual_lead_in", r"\P{L}+\z", ""))
    label_word_counts = F.expr(
        "if(named, array(0), sequence(1, size(split(cell, ' '))))"
    )
    label_end = "if(named, label_at + length(label), length(substring_index(cell, ' ', label_words)) + 1)"
    text = F.expr(
        f"concat(usual_lead_in, ' ', trim(leading ' :$' from substring(cell, {label_end})))"
    )
    return (
        cells.filter("usual_lead_in is not null and cell is not null")
        .withColumn("label", label)
        .withColumn("label_at", F.expr("instr(lower(cell), label)"))
        .withColumn("named", F.col("label_at") > 0)
        .filter(
            F.col("named")
            | (F.expr("in_usual_column and in_usual_row") & _has_new_label("cell"))
        )
        .withColumn("label_words", F.explode(label_word_counts))
        .withColumns({"row_named": F.col("in_usual_row"), "text": text})
        .drop("label", "label_at")
    )
