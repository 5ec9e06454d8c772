import random
import re
from itertools import count

import pytest

from platbook.llm.licenses import CONFIDENCE, LicenseRule, default_rules, scan_licenses
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_no_python_udfs,
    table,
    with_conflicting_columns,
)

RULES = default_rules()
PRIORITY = {kind: rank for rank, kind in enumerate(CONFIDENCE)}

LICENSE_STATEMENTS = {
    'Licensed under the Apache License, Version 2.0 (the "License");': ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "# under the GNU Lesser General Public\n# License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License v3": ["agpl-3.0"],
    "Photo: CC BY-NC-SA 4.0. Code: released under the MIT License.": [
        "cc-by-nc-sa-4.0",
        "mit",
    ],
    "This file is NOT licensed under the GNU General Public License.": [],
    "You were put in cc by mistake.": [],
    "Wir kommen mit dem Zug. Alle Rechte vorbehalten.": ["proprietary"],
    "submit licenses; émit license": [],
}


def reference_detections(text: str | None, rules=RULES) -> tuple[int, list[tuple]]:
    """Detect licenses by brute force: apply every rule, then compare detections pairwise for suppression."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    normalized = " ".join(words)
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
            rule_index,
            PRIORITY[rule.kind],
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized, re.ASCII
        )
    ]

    def suppresses(other, detection) -> bool:
        if other[3] != detection[3]:
            return (
                other[3] > detection[3]
                and other[0] < detection[1]
                and detection[0] < other[1]
            )
        return (
            other[0] <= detection[0]
            and detection[1] <= other[1]
            and (other[:2] != detection[:2] or other[2] < detection[2])
        )

    return len(words), sorted(
        (*detection[:3], any(suppresses(other, detection) for other in detections))
        for detection in detections
    )


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate random text that matches a pattern from the rule file."""

    def expand_group(match: re.Match) -> str:
        return (
            rng.choice(match[1].split("|"))
            if not match[2] or rng.random() < 0.5
            else ""
        )

    text = (
        pattern.replace(r"\S+", "word")
        .replace(r"\S*", "")
        .replace(r"\d", "4")
        .replace("{0,10}?", "?")
    )
    text = re.sub(r"\[(\w+)]", lambda match: f"(?:{'|'.join(match[1])})", text)
    text = re.sub(r"([\w ])\?", r"(?:\1)?", text)
    while "(" in text:
        text = re.sub(r"\(\?:([^()]*)\)(\??)", expand_group, text)
    return text


def run_license_scan(spark, texts, rules=None) -> list:
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, enumerate(texts)))
    return sorted(scan_licenses(docs, rules).collect())


def test_every_rule_match_contains_its_keyword():
    rng = random.Random(1)
    assert len(RULES) > 250
    for rule in RULES:
        for example in {generate_matching_text(rule.pattern, rng) for _ in range(40)}:
            assert re.fullmatch(
                rule.pattern, example
            ) and rule.keyword in example.split(" "), rule


def test_statements_get_most_specific_label(spark):
    assert [row.labels for row in run_license_scan(spark, LICENSE_STATEMENTS)] == list(
        LICENSE_STATEMENTS.values()
    )


def test_detections_match_search_without_prefilter(spark):
    rng = random.Random(2)
    examples = [generate_matching_text(rule.pattern, rng) for rule in RULES]
    combined = [
        " ".join(rng.sample(examples, 4)).replace(" ", rng.choice(["-", "\n * ", "  "]))
        for _ in range(60)
    ]
    texts = [
        *examples,
        *map(str.title, combined),
        None,
        "",
        " .. ",
        "cc by cc by",
        "MİT license",
        "cc\xa0by",
        "|cc by|$0",
    ]
    for row, text in zip(run_license_scan(spark, texts), texts, strict=True):
        actual = [
            (detection.start, detection.end, detection.rule, detection.suppressed)
            for detection in row.detections
        ]
        assert (row.n_words, actual) == reference_detections(text), text


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_first_rule_takes_precedence_for_identical_spans(spark, order):
    (row,) = run_license_scan(
        spark,
        ["free beer"],
        [LicenseRule(label, "name", "beer", "free beer") for label in order],
    )
    assert (row.labels, row.score) == ([order[0]], CONFIDENCE["name"])


def test_very_long_text_is_scanned_without_truncation(spark):
    (row,) = run_license_scan(spark, ["filler " * 300_000 + "MIT License. " * 20_000])
    assert [detection.start for detection in row.detections] == [
        start for start, _ in zip(count(300_000, 2), range(20_000))
    ]


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (1, "MIT License"),
            (1, "MIT License"),
            (1, "plain"),
            (None, "CC0"),
            (2, None),
        ],
    )
    results = {
        (row.doc_id, row.n_words, *row.labels) for row in scan_licenses(docs).collect()
    }
    assert results == {(1, 2, "mit"), (1, 1), (None, 1, "cc0-1.0"), (2, 0)}
    assert scan_licenses(docs.limit(0)).count() == 0
    assert_no_python_udfs(scan_licenses(docs))
