"""Detect benchmark contamination in a corpus using approximate word-level matching.

An item allowed up to ``k`` word edits is split into ``k + 1`` segments. By the pigeonhole principle, every match
contains at least one unedited segment. Segments are looked up by hash, and the window around each hit is verified
with Myers' bit-parallel edit distance (JACM 1999). The corpus is only scanned, never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.llm.words import tokenize_normalized, iter_chunk_slices, ngram_hashes
from platbook.operators.ordering import with_offset
from platbook.operators.sizing import checkpoint_and_measure
from platbook.sources.workspace import checkpoint

# Items with fewer words occur in ordinary text by chance, so they must match the entire document.
DISTINCTIVE_WORDS = 5
# Length of the hash prefix used to rule out nearly all n-grams before searching the index.
_PREFILTER_BITS = 24
_MATCH_FIELDS = ("item_id", "item_words", "distance", "end_word")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    error_rate: float = 0.2,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per matching pair of ``docs`` (``doc_id``, ``text``) and ``items`` (``item_id``, ``text``).

    An item of ``item_words`` words matches a document if some passage is within ``error_rate * item_words`` word
    insertions, deletions or substitutions of it, ignoring case and punctuation. ``distance`` is the minimum edit
    distance, and ``end_word`` is the end position of the first passage at that distance.

    Items are broadcast in blocks of about ``block_bytes``, and the corpus is scanned once per block. Null texts and
    texts without words never match, and long texts are not truncated. Items are deduplicated, duplicate documents
    are reported separately, and null IDs are preserved. Other columns are ignored. If either input is empty, the
    result is empty.
    """
    scans = (
        docs.select("doc_id", F.inline(matches))
        for matches in _iter_block_matches(items, error_rate, block_bytes)
    )
    return reduce(DataFrame.union, map(checkpoint, scans))


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    error_rate: float = 0.2,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Drop rows of ``docs`` that match any item, as defined by ``find_leaks``. Keeps all columns and ignores IDs.

    With one block of items this is a plain filter. With several, the remaining rows are checkpointed between blocks.
    """
    for block_idx, matches in enumerate(
        _iter_block_matches(items, error_rate, block_bytes)
    ):
        docs = (checkpoint(docs) if block_idx else docs).filter(F.size(matches) == 0)
    return docs


def find_nearest_passage(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any passage of ``text``, and the first best match's end.

    Each dynamic programming column is encoded as two bitmasks: its positive and negative vertical deltas.
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) & full_mask
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row) - (h_neg >> last_row)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _iter_block_matches(
    items: DataFrame, error_rate: float, block_bytes: int
) -> Iterator[Column]:
    """Yield one array column per block of items, containing that block's matches in each row's ``text``."""
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and less than 1.")
    for block in _split_into_blocks(items, block_bytes):
        index = _build_segment_index(block.toArrow(), Fraction(str(error_rate)))
        yield _build_match_column(items.sparkSession.sparkContext.broadcast(index))


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into blocks that exceed ``block_bytes`` by at most one item."""
    distinct = checkpoint_and_measure(
        items.select(F.col("item_id").cast("long"), "text")
        .filter("text is not null")
        .distinct()
    )
    if distinct.bytes <= block_bytes:
        return [distinct.frame]
    sized = distinct.frame.withColumn("bytes", F.octet_length("text") + 16)
    assigned = with_offset(sized, [], ["item_id", "text"], "bytes", "offset")
    assigned = checkpoint(
        assigned.selectExpr("item_id", "text", f"offset div {block_bytes} as block")
    )
    return [
        assigned.filter(assigned.block == block)
        for block in range(assigned.agg(F.max("block")).first()[0] + 1)
    ]


def _build_segment_index(items: pa.Table, error_rate: Fraction) -> dict:
    """Build an index of each item's word hashes and edit budget, plus all segments sorted by hash."""
    tokens = tokenize_normalized(items["text"].combine_chunks())
    words = tokens.hashes()
    sizes = np.diff(tokens.bounds)
    max_edits = np.array([int(size * error_rate) for size in sizes.tolist()], np.int64)
    segment_counts = np.where(sizes > 0, max_edits + 1, 0)
    item_idx = np.repeat(np.arange(len(sizes)), segment_counts)
    length = (sizes // (max_edits + 1))[item_idx]
    offset = (
        np.arange(len(item_idx))
        - (np.cumsum(segment_counts) - segment_counts)[item_idx]
    ) * length
    hashes = np.empty(len(item_idx), np.uint64)
    for size in (unique_lengths := np.unique(length).tolist()):
        hashes[length == size] = ngram_hashes(words, size)[
            (tokens.bounds[item_idx] + offset)[length == size]
        ]
    order = np.argsort(hashes)
    return {
        "ids": items["item_id"].to_pylist(),
        "words": [words[start:end] for start, end in pairwise(tokens.bounds)],
        "budgets": max_edits.tolist(),
        "lengths": unique_lengths,
        "hashes": hashes[order],
        "pieces": np.stack([item_idx, offset], axis=1)[order],
    }


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _find_segment_hits(
    words: np.ndarray, bounds: np.ndarray, index: dict, prefilter: np.ndarray
) -> dict[tuple, set[int]]:
    """Map each (text, item) pair with a segment hit to the item's candidate start positions, assuming no edits."""
    starts = defaultdict(set)
    for length in index["lengths"]:
        ngrams = ngram_hashes(words, length)
        positions = np.flatnonzero(prefilter[_prefilter_slots(ngrams)])
        lows, highs = (
            np.searchsorted(index["hashes"], ngrams[positions], side)
            for side in ("left", "right")
        )
        hits = np.stack(
            [np.searchsorted(bounds, positions, "right") - 1, positions, lows, highs],
            axis=1,
        )
        for text_idx, position, low, high in hits[lows < highs].tolist():
            for item_idx, offset in index["pieces"][low:high].tolist():
                starts[text_idx, item_idx].add(
                    position - offset - int(bounds[text_idx])
                )
    return starts


def _verify_candidate(
    item: np.ndarray, max_edits: int, text: np.ndarray, starts: set[int]
) -> tuple[int, int]:
    """Run ``find_nearest_passage`` around each start, merging overlapping windows so no word is scanned twice."""
    windows = []
    for start in sorted(starts):
        low, high = max(start - max_edits, 0), start + len(item) + max_edits
        if windows and low <= windows[-1][1]:
            low, _ = windows.pop()
        windows.append((low, high))
    best_matches = (
        (low, *find_nearest_passage(item.tolist(), text[low:high].tolist()))
        for low, high in windows
    )
    return min((distance, low + end) for low, distance, end in best_matches)


def _find_matches(
    texts: pa.Array, index: dict, prefilter: np.ndarray
) -> list[list[tuple]]:
    tokens = tokenize_normalized(texts)
    words = tokens.hashes()
    matches = [[] for _ in range(len(texts))]
    for (text_idx, item_idx), starts in _find_segment_hits(
        words, tokens.bounds, index, prefilter
    ).items():
        text = words[tokens.bounds[text_idx] : tokens.bounds[text_idx + 1]]
        item = index["words"][item_idx]
        if len(item) >= DISTINCTIVE_WORDS or len(item) == len(text):
            distance, end = _verify_candidate(
                item, index["budgets"][item_idx], text, starts
            )
            if distance <= index["budgets"][item_idx]:
                matches[text_idx].append(
                    (index["ids"][item_idx], len(item), distance, end)
                )
    return matches


def _build_match_column(index: Broadcast) -> Column:
    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: bigint' for name in _MATCH_FIELDS)}>>"
    )
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[_prefilter_slots(index.value["hashes"])] = True
        for texts in batches:
            matches = [
                row
                for chunk in iter_chunk_slices(texts)
                for row in _find_matches(texts[chunk], index.value, prefilter)
            ]
            yield pa.array(
                matches, pa.list_(pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64())))
            )

    return search("text")
