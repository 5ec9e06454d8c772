"""Vectorized tokenization and hashing of text batches within a task, without a per-token Python loop."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target bytes of text that a task processes at a time. A single longer text can exceed it.
PORTION_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The tokens of text ``i`` are ``vocabulary[indices[bounds[i] : bounds[i + 1]]]``. A null text has no tokens."""

    vocabulary: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    def hashes(self, prefix_len: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token in order, using only its first ``prefix_len`` characters if given."""
        tokens = (
            self.vocabulary
            if prefix_len is None
            else pc.utf8_slice_codeunits(self.vocabulary, 0, prefix_len)
        )
        encoded = tokens.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )[self.indices]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``PORTION_BYTES`` each, without splitting any individual text."""
    byte_offsets = counts_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1
    )[:-1]
    chunk_starts = np.flatnonzero(
        np.diff(byte_offsets // PORTION_BYTES, prepend=-1)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(pa.array(is_nonempty)),
        counts_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()],
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    tokens, bounds = _split(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase, NFKC-normalized runs of letters and digits, dropping punctuation.

    Chinese and Japanese are written without spaces, so each of their characters is a separate token.
    """
    tokenized = tokenize_whitespace(texts)
    # Normalize each distinct token only once. It may produce zero, one or several subtokens.
    tokens = pc.utf8_lower(pc.utf8_normalize(tokenized.vocabulary, "NFKC"))
    tokens = pc.replace_substring_regex(tokens, r"[^\pL\pM\pN]+", " ")
    subtokens, starts = _split(
        pc.replace_substring_regex(
            tokens, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )
    )
    counts = np.diff(starts)[tokenized.indices]
    offsets = counts_to_offsets(counts)
    indices = np.repeat(starts[tokenized.indices] - offsets[:-1], counts) + np.arange(
        offsets[-1]
    )
    return TokenizedTexts(subtokens, indices, offsets[tokenized.bounds])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of the n-gram starting at each position in ``words``, an array of token hashes."""
    ngram_count = max(len(words) - n + 1, 0)
    hashes = words[:ngram_count].copy()
    for offset in range(1, n):
        hashes *= _HASH_MULTIPLIER
        hashes += words[offset : offset + ngram_count]
    hashes ^= hashes >> np.uint64(32)
    return hashes * _HASH_MULTIPLIER
