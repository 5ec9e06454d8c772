"""Detect license statements with ordered signature rules in pure Spark SQL.

Texts are normalized to words, so rules do not need to handle case, punctuation, comment markers or line breaks.
Each rule's regex runs only on texts containing its keyword, so most texts skip all of the hundreds of rules.
Only the detections are shuffled, to resolve overlaps.
"""

from collections import defaultdict
from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.operators.columns import constant, with_columns_once

# Rule kinds in ascending priority order, mapped to the confidence that the matched license applies.
CONFIDENCE = {
    "phrase": 0.5,
    "mention": 0.5,
    "name": 0.7,
    "notice": 0.9,
    "terms": 0.95,
    "tag": 1.0,
    "denial": 0.0,
}

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_RULE = "struct<rule: int, label: string, kind: string, priority: int, confidence: double, pattern: string>"


class LicenseRule(NamedTuple):
    """A regex rule over lowercase, single-spaced words. Every match must contain ``keyword`` as a whole word."""

    label: str
    kind: str
    keyword: str
    pattern: str


def default_rules() -> list[LicenseRule]:
    """Load the rules from ``license_rules.txt`` in file order."""
    lines = (
        (files(__package__) / "license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return [
        LicenseRule(*line.split(maxsplit=3))
        for line in lines
        if line and not line.startswith("#")
    ]


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return ``n_words``, ``detections``, ``labels`` and ``score`` for each of ``docs`` (``doc_id``, ``text``).

    A detection is ``(start, end, rule, label, kind, confidence, suppressed)``, with 0-based word offsets and an
    exclusive end. It is suppressed if it overlaps a higher-priority detection or is contained in one of equal
    priority; for identical spans, the earlier rule takes precedence. ``labels`` lists the labels of unsuppressed
    detections, excluding denials, and ``score`` is their maximum confidence, or 0 if there are none.

    A word is a sequence of ASCII alphanumeric or non-ASCII characters. Null and empty texts have no words, and long
    texts are not truncated. Rows are deduplicated by ID and text, including rows with a null ID. Other columns are
    ignored, and empty input produces no rows.
    """
    letters = "abcdefghijklmnopqrstuvwxyz"
    lowered = F.translate(F.coalesce("text", F.lit("")), letters.upper(), letters)
    # Skip single spaces: they are by far the most common separator and need no replacement.
    normalized = F.trim(
        F.regexp_replace(
            lowered, f"[{_SEPARATORS}&&[^ ]]{_SEPARATORS}*+| {_SEPARATORS}++", " "
        )
    )
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    texts = with_columns_once(texts, {"text": normalized})

    segments = _split_by_rules(texts, default_rules() if rules is None else rules)
    # Deduplicate within each task first, then repartition to colocate each document's segments.
    segments = segments.distinct().repartition("doc_id", "text_hash")
    running_window = (
        Window.partitionBy("doc_id", "text_hash", "rule")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = segments.withColumn("end", F.sum("spaces").over(running_window) + 1)
    matches = spans.withColumn(
        "start", F.expr("if(part % 2 = 1, end - spaces - 1, null)")
    )
    matches = matches.withColumn("priority", F.expr("if(part % 2 = 1, priority, null)"))

    detection = F.struct(
        "start", "end", "rule", "label", "kind", "confidence", "suppressed"
    )
    per_doc = matches.withColumn("suppressed", _is_suppressed()).groupBy(
        "doc_id", "text_hash", "n_words"
    )
    per_doc = per_doc.agg(
        F.array_sort(
            F.collect_list(F.when(F.col("start").isNotNull(), detection))
        ).alias("detections")
    )
    active_detections = F.expr(
        "filter(detections, found -> not found.suppressed and found.kind != 'denial')"
    )
    return per_doc.select(
        "doc_id",
        "n_words",
        "detections",
        F.array_sort(F.array_distinct(active_detections["label"])).alias("labels"),
        F.coalesce(F.array_max(active_detections["confidence"]), F.lit(0.0)).alias(
            "score"
        ),
    )


def _count_spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))).cast(
        "long"
    )


def _split_by_rules(texts: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Split each text into segments for every rule whose keyword it contains.

    Odd-numbered segments are matches. Texts without any keyword produce one row with null rule columns.
    """
    rules_by_keyword = defaultdict(list)
    for rule_idx, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append(
            {
                **rule._asdict(),
                "rule": rule_idx,
                "priority": list(CONFIDENCE).index(rule.kind),
                "confidence": CONFIDENCE[rule.kind],
                "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
            }
        )
    rule_map = constant(rules_by_keyword, f"map<string, array<{_RULE}>>")

    words = F.split("text", " ")
    with_keywords = with_columns_once(
        texts,
        {
            "n_words": F.when(F.col("text") == "", 0)
            .otherwise(F.size(words))
            .cast("long"),
            "keywords": F.array_intersect(words, F.map_keys(rule_map)),
        },
    )
    candidates = with_keywords.select(
        "*",
        F.inline_outer(
            F.flatten(F.transform("keywords", lambda keyword: rule_map[keyword]))
        ),
    )
    segments = F.split(F.regexp_replace("text", F.col("pattern"), F.lit("|$0|")), r"\|")
    output_cols = candidates.drop("text", "keywords", "pattern").columns
    return candidates.select(
        *output_cols,
        F.posexplode_outer(F.transform(segments, _count_spaces)).alias(
            "part", "spaces"
        ),
    )


def _is_suppressed() -> Column:
    """Flag suppressed detections with one forward and one backward pass per document, avoiding pairwise comparison."""
    doc_window = Window.partitionBy("doc_id", "text_hash").rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = doc_window.orderBy("start", F.desc("end"), "rule")
    backward_window = doc_window.orderBy(F.desc("start"), "end", F.desc("rule"))
    priority = F.col("priority")
    start = F.col("start")
    end = F.col("end")
    conditions = [
        (F.max(F.when(priority == level, end)).over(forward_window) >= end)
        | (F.max(F.when(priority > level, end)).over(forward_window) > start)
        | (F.min(F.when(priority > level, start)).over(backward_window) < end)
        for level in range(len(CONFIDENCE))
    ]
    return F.coalesce(F.get(F.array(*conditions), priority), F.lit(False))
