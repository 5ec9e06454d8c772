"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space", TKDE 2020).

The first byte of a shingle's hash selects a bucket. Each bucket's register stores only the order of magnitude and
leading bits of its minimum hash, using 16 bits instead of MinHash's 64::

    borrowed (1 bit) | leading zeros (5 bits) | mantissa (10 bits)
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from platbook.llm.words import ngram_hashes, tokenize_whitespace

BUCKETS = 256
MANTISSA_BITS = 10
BORROWED_FLAG = np.uint16(1 << 15)
# Maximum probability that two sets exactly at the threshold share no LSH band and are never compared.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# A pair is verified unless its estimate is more than this many standard errors below the threshold.
STANDARD_ERRORS = 6

_VALUE_BITS = 52


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text shorter than ``shingle_words`` yields one shingle; a text with no words yields none.
    """
    tokens = tokenize_whitespace(texts)
    words = tokens.hashes()
    ngrams = ngram_hashes(words, shingle_words)
    shingle_sets = []
    for start, end in pairwise(tokens.bounds.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(ngram_hashes(words[start:end], max(end - start, 1)))
        else:
            sorted_hashes = np.sort(ngrams[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def build_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of registers per shingle set. Empty buckets are set to ``BORROWED_FLAG``."""
    shingles = np.concatenate(shingle_sets)
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    min_hashes = np.full(len(shingle_sets) * BUCKETS, 1 << _VALUE_BITS)
    buckets = (shingles >> np.uint64(56)).view(np.int64)
    np.minimum.at(
        min_hashes,
        rows * BUCKETS + buckets,
        shingles.view(np.int64) & ((1 << _VALUE_BITS) - 1),
    )
    fraction, exponent = np.frexp(min_hashes | 1)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.minimum(_VALUE_BITS - exponent, 31) << MANTISSA_BITS | mantissa
    return (
        np.where(exponent > _VALUE_BITS, BORROWED_FLAG, registers)
        .astype(np.uint16)
        .reshape(len(shingle_sets), BUCKETS)
    )


def densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from a non-empty one so that LSH bands are equally informative for short texts.

    Each bucket probes the others in its own fixed random order (Shrivastava, ICML 2017).
    """
    dense = registers.copy()
    rows, buckets = np.nonzero(
        (registers == BORROWED_FLAG)
        & (registers != BORROWED_FLAG).any(axis=1, keepdims=True)
    )
    for probe_buckets in (
        np.random.default_rng(0)
        .permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1)
        .T
    ):
        probed_values = registers[rows, probe_buckets[buckets]]
        dense[rows, buckets] = probed_values | BORROWED_FLAG
        rows = rows[probed_values == BORROWED_FLAG]
        buckets = buckets[probed_values == BORROWED_FLAG]
    return dense


def band_width(threshold: float) -> int:
    """Return the widest band, up to six registers, that satisfies ``MAX_FALSE_NEGATIVE_RATE``, or 1 if none does."""
    return max(
        (
            n
            for n in range(1, 7)
            if (1 - threshold**n) ** (BUCKETS // n) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets due to limited register precision."""
    load = (size + other_sizes) / BUCKETS
    # Average relative width of the hash range that maps to a single register value.
    precision = 2.0**-MANTISSA_BITS / (2 * np.log(2))
    return (
        BUCKETS
        * precision
        * size
        * other_sizes
        / (size + other_sizes) ** 2
        * (1 - np.exp(-load) * (1 + load))
    )


def estimate(
    sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate against each other sketch, and the number of buckets used."""
    n_matching = np.count_nonzero((others == sketch) & (sketch < BORROWED_FLAG), axis=1)
    n_filled = np.count_nonzero((others & sketch) < BORROWED_FLAG, axis=1)
    return (n_matching - expected_collisions(size, other_sizes)) / n_filled, n_filled


def filter_candidates(
    registers: np.ndarray,
    sizes: np.ndarray,
    row: int,
    candidates: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Keep candidates whose similarity to ``row`` could reach the threshold, allowing for sketch estimation error."""
    similarity, n_filled = estimate(
        registers[row], sizes[row], registers[candidates], sizes[candidates]
    )
    std_error = np.sqrt((threshold * (1 - threshold) + 1 / BUCKETS) / n_filled)
    return candidates[similarity >= threshold - STANDARD_ERRORS * std_error]
