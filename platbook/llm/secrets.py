"""Detect credentials and distinguish live secrets from examples by how many owners share them.

A value published by many unrelated owners is assumed to come from documentation. A high-entropy value with a single
owner is probably real, however many of that owner's repositories contain it. Candidates are hashed in the task that
finds them, so no plaintext secret is written to a shuffle file, a checkpoint or the output.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.llm.words import split_batches
from platbook.operators.sizing import lookup_join
from platbook.sources.workspace import checkpoint


class SecretRule(NamedTuple):
    """A detection rule whose pattern must be valid in both RE2 and ``re``.

    The secret is the pattern's single capture group, or the whole match if it has none.
    """

    kind: str
    pattern: str
    min_length: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{22,}"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack", r"\bxox[abeoprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,})"),
    SecretRule("bearer", r"\bBearer ([\w.~+/-]{20,}=*)"),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]{6,})@"),
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,})"
    ),
)

# A value is a placeholder if it contains one of these markers, is all digits, or has low entropy (bits per character).
PLACEHOLDER = r"(?i)example|sample|change_?me|placeholder|dummy|redacted|your[_-]|xxxx|_test_|^[0-9]+$"
MIN_LIVE_ENTROPY = 2.8

_CANDIDATE_SCHEMA = (
    "kind string, start long, end long, secret_hash string, entropy double, placeholder boolean, "
    "match_start long, match_end long"
)


def find_secrets(
    docs: DataFrame,
    *,
    owner: Column | str = "owner",
    repository: Column | str = "repository",
    rules: Sequence[SecretRule] = RULES,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return one row per candidate secret in ``docs`` (``doc_id``, ``text``), with corpus-wide counts for its value.

    ``start`` and ``end`` delimit the value; ``match_start`` and ``match_end`` delimit the full match, such as a whole
    assignment. Offsets are in code points and end-exclusive. Matches of one rule do not overlap, but matches of
    different rules may. ``occurrences``, ``repositories`` and ``owners`` are exact counts over the whole corpus, and
    ``verdict`` is the first of these that applies:

    - ``example``: it has at least ``example_owners`` owners, or several owners and at least ``example_repositories``
      repositories in total;
    - ``placeholder``: it matches the placeholder pattern or has low entropy;
    - ``shared``: it has more than one owner, for example after a fork;
    - ``live``: it has a single owner.

    Null or empty texts have no candidates, and long texts are scanned in full. All null owners count as one, as do
    an owner's null repositories. Duplicate rows are each reported but do not increase the owner or repository counts.
    Other columns are ignored, and empty input returns no rows.
    """
    projected = docs.select(F.col("doc_id").cast("long"), owner, repository, "text")
    candidates = checkpoint(
        _scan_candidates(projected.toDF("doc_id", "owner", "repository", "text"), rules)
    )

    # Each step uses map-side partial aggregation, so a very common example value does not cause skew.
    repo_counts = candidates.groupBy("secret_hash", "owner", "repository").agg(
        F.count("*").alias("uses")
    )
    owner_counts = repo_counts.groupBy("secret_hash", "owner").agg(
        F.expr("sum(uses) as uses"), F.expr("count(*) as n")
    )
    totals = owner_counts.groupBy("secret_hash").agg(
        F.sum("uses").alias("occurrences"),
        F.sum("n").alias("repositories"),
        F.count("*").alias("owners"),
    )
    with_counts = lookup_join(
        candidates, totals.filter("occurrences > 1"), ["secret_hash"]
    ).fillna(1, totals.columns[1:])

    is_example = F.expr(
        f"owners >= {example_owners} or owners > 1 and repositories >= {example_repositories}"
    )
    verdict = (
        F.when(is_example, "example")
        .when(
            F.col("placeholder") | (F.col("entropy") < MIN_LIVE_ENTROPY), "placeholder"
        )
        .when(F.col("owners") > 1, "shared")
        .otherwise("live")
    )
    return with_counts.select(
        *candidates.drop("placeholder").columns,
        *totals.columns[1:],
        verdict.alias("verdict"),
    )


def _entropy(value: str) -> float:
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) / len(value)


def _find_matches(texts: pa.Array, rule: SecretRule) -> Iterator[tuple]:
    """Yield a rule's matches. RE2 prefilters the batch, so ``re`` extracts offsets from only the few matching texts."""
    pattern = re.compile(rule.pattern, re.ASCII)
    has_match = (
        pc.match_substring_regex(texts, rule.pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    for row in np.flatnonzero(has_match).tolist():
        for match in pattern.finditer(texts[row].as_py()):
            if len(value := match[pattern.groups]) >= rule.min_length:
                digest = hashlib.sha256(value.encode()).hexdigest()
                is_placeholder = bool(re.search(PLACEHOLDER, value))
                yield row, rule.kind, *match.span(pattern.groups), digest, _entropy(
                    value
                ), is_placeholder, *match.span()


def _scan_candidates(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    metadata_schema = docs.drop("text").schema
    names = [
        *metadata_schema.names,
        *(column.split()[0] for column in _CANDIDATE_SCHEMA.split(",")),
    ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            if matches := [
                match for rule in rules for match in _find_matches(batch["text"], rule)
            ]:
                row_indices, *columns = map(pa.array, zip(*matches))
                yield pa.record_batch(
                    [
                        *batch.select(metadata_schema.names).take(row_indices).columns,
                        *columns,
                    ],
                    names,
                )

    return docs.mapInArrow(
        scan_batches, f"{metadata_schema.toNullable().toDDL()}, {_CANDIDATE_SCHEMA}"
    )
