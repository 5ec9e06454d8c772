"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary text. Every window of a document is compressed
with both; its *gain* is the number of bytes that the toxic dictionary saves over the ordinary one. The gain threshold
and the logistic regression weights that map a document's windows to a probability are calibrated out of fold, on
documents held out from dictionary training.

Abuse is often a few words among hundreds, and two design choices preserve that signal. First, text is compressed as
a stream of 8-byte hash codes, one per word and one for its stem, so short and long words save equally and shared
syllables save nothing. Second, each dictionary is built from the terms that discriminate its class, because
Zstandard's own trainer selects the most frequent content, which is the same in both classes. Within a text, a word
counts once and a stem counts once per distinct word with that stem, so an insult is learned from few examples even if
each inflects it differently.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.llm.words import (
    tokenize_normalized,
    split_batches,
    iter_chunk_slices,
    ngram_hashes,
)
from platbook.operators.ordering import get_latest_per_key
from platbook.sources.workspace import checkpoint

WINDOW_WORDS = 32
# A document is scored on its most toxic passage of this many windows, so benign text cannot dilute abuse.
PASSAGE_WINDOWS = 32
STEM_LETTERS = 5
FOLDS = 4
# Candidate gain thresholds, in bytes. A window counts when its gain exceeds the selected threshold.
GAIN_THRESHOLDS = (0, 3, 6, 12)
# A discriminative word is this many times more frequent in its class, with a log-likelihood ratio for p < 0.00001.
MIN_FREQUENCY_RATIO = 4
SIGNIFICANCE_THRESHOLD = 19.51
RIDGE_PENALTY = 0.1

# Zstandard stores a window uncompressed unless it can save several bytes. Trailing zeros ensure that it always can.
_PADDING = bytes(32)


class Dictionaries(NamedTuple):
    """Raw content of the two Zstandard dictionaries, in label order."""

    ordinary: bytes
    toxic: bytes


class ToxicityModel(NamedTuple):
    """Fitted model parameters, as plain values that can be persisted and applied to any corpus."""

    dictionaries: Dictionaries
    gain_threshold: int
    weights: tuple[float, ...]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 16_000,
    dictionary_words: int = 4096,
    seed: int = 0,
) -> ToxicityModel:
    """Train and calibrate a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``sample_rows`` labels are sampled by a seeded hash. Their texts stay on the executors, and near
    duplicates count once. Null labels and texts with no words are ignored; conflicting labels resolve to 1.
    With no toxic examples, as with empty input, the model classifies nothing as toxic. Other columns are ignored.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(sample_rows)
    sample = checkpoint(
        _build_training_examples(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        )
    )
    *fold_dictionaries, full_dictionaries = _train_dictionaries(
        sample, dictionary_words
    )

    targets, features = _out_of_fold_features(sample, fold_dictionaries)
    if not targets.any():
        return ToxicityModel(full_dictionaries, 0, (-30.0, 0.0, 0.0, 0.0, 0.0))
    fits = [_logistic_fit(features[:, i], targets) for i in range(len(GAIN_THRESHOLDS))]
    (_, weights), threshold = min(zip(fits, GAIN_THRESHOLDS))
    return ToxicityModel(full_dictionaries, threshold, weights)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, based on its most toxic passage. Long texts are not truncated.

    Identical texts get identical scores. Null texts and texts with no words get the low baseline score.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        compressors = _build_compressors(model.dictionaries)
        encoded = (
            codes
            for chunk in iter_chunk_slices(texts)
            for codes in _encode(texts[chunk])
        )
        features = [
            _extract_features(
                _window_gains(codes.tobytes(), compressors), model.gain_threshold
            )
            for codes in encoded
        ]
        return pa.array(
            _sigmoid(
                (np.reshape(features, (-1, len(model.weights))) * model.weights).sum(
                    axis=1
                )
            )
        )

    return score(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores strictly below ``threshold``, preserving all columns.

    Duplicate rows are kept or dropped together, and empty input returns no rows.
    """
    return docs.filter(toxicity_score("text", model) < threshold)


def _encode(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as an array with one (word code, stem code) row per word."""
    words = tokenize_normalized(texts)
    codes = np.stack([words.hashes(), ~words.hashes(STEM_LETTERS)], axis=1)
    return [codes[start:end] for start, end in pairwise(words.bounds)]


def _vocabulary(codes: np.ndarray) -> np.ndarray:
    """Return the word and stem codes of each distinct word in a text."""
    _, first_indices = np.unique(codes[:, 0], return_index=True)
    return codes[first_indices].view(np.int64).ravel()


def _build_compressors(dictionaries: Dictionaries) -> list[zstandard.ZstdCompressor]:
    # Faster strategies skip positions and miss one in ten dictionary words.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=20,
        hash_log=16,
        chain_log=16,
        search_log=3,
    )
    # Pad both ends, because Zstandard ignores the first and last bytes of a dictionary.
    padded = (content.center(len(content) + 32, b"\1") for content in dictionaries)
    zstd_dicts = (
        zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        for content in padded
    )
    return [
        zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        for dictionary in zstd_dicts
    ]


def _window_gains(
    codes: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    ordinary, toxic = compressors
    window_bytes = 16 * WINDOW_WORDS
    windows = (
        codes[start : start + window_bytes] + _PADDING
        for start in range(0, len(codes), window_bytes)
    )
    return [
        len(ordinary.compress(window)) - len(toxic.compress(window))
        for window in windows
    ]


def _extract_features(gains: list[int], threshold: int) -> np.ndarray:
    """Return the most toxic passage's features: intercept, max gain, gain above the threshold, mean gain and length."""
    prefix_sums = [0, *accumulate(max(gain - threshold, 0) for gain in gains)]
    length = min(len(gains), PASSAGE_WINDOWS)
    excess, start = max(
        (prefix_sums[i + length] - prefix_sums[i], i)
        for i in range(len(gains) - length + 1)
    )
    passage = gains[start : start + length]
    return np.arcsinh(
        [
            1,
            max(passage, default=0) / 4,
            excess / 4,
            sum(passage) / (length + 2),
            length / 2,
        ]
    )


def _build_training_examples(labelled: DataFrame) -> DataFrame:
    """Encode texts, deduplicate by minimum shingle hash (which near duplicates usually share), and assign folds."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            encoded = _encode(batch["text"])
            shingles = (
                ngram_hashes(codes[:, 0], min(5, len(codes))).view(np.int64)
                for codes in encoded
            )
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"],
                    "family": pa.array(
                        [hashes.min() if len(hashes) else None for hashes in shingles],
                        pa.int64(),
                    ),
                    "codes": pa.array(
                        [codes.tobytes() for codes in encoded], pa.binary()
                    ),
                    "vocabulary": pa.array(
                        [_vocabulary(codes) for codes in encoded], pa.list_(pa.int64())
                    ),
                }
            )

    schema = "toxic int, family bigint, codes binary, vocabulary array<bigint>"
    examples = labelled.mapInArrow(encode_batches, schema).filter("family is not null")
    return get_latest_per_key(examples, ["family"], ["toxic", "codes"]).withColumn(
        "fold", F.pmod(F.hash("family"), F.lit(FOLDS))
    )


def _train_dictionaries(sample: DataFrame, max_codes: int) -> list[Dictionaries]:
    """Train one pair of dictionaries per held-out fold, followed by a final pair trained on all folds."""
    fold_labels = [(fold, label) for fold in range(FOLDS) for label in (0, 1)]
    totals = sample.groupBy("fold", "toxic").agg(F.sum(F.size("vocabulary"))).collect()
    by_code = sample.select(
        "fold", "toxic", F.explode("vocabulary").alias("code")
    ).groupBy("code")
    counts = by_code.agg(
        *(
            F.expr(f"count_if(fold = {f} and toxic = {label}) as n_{f}_{label}")
            for f, label in fold_labels
        )
    )

    def build_stack_row(held_out: int, label: int) -> str:
        class_cols, other_cols = (
            [f"n_{f}_{c}" for f in range(FOLDS) if f != held_out]
            for c in (label, 1 - label)
        )
        class_totals = [
            1 + sum(n for f, toxic, n in totals if f != held_out and toxic == c)
            for c in (0, 1)
        ]
        counts_sql = f"{' + '.join(class_cols)}, greatest({', '.join(class_cols)}), {' + '.join(other_cols)}"
        return f"{held_out}, {label}, {counts_sql}, {class_totals[label] / sum(class_totals)}D"

    stack_rows = [
        build_stack_row(held_out, label)
        for held_out in range(FOLDS + 1)
        for label in (0, 1)
    ]
    stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) as (fold, label, own, in_one_fold, other, share)"
    # Drop codes seen in only one fold: they may come from a single text and reflect only its topic.
    code_stats = counts.selectExpr("code", stack_sql).filter("own > in_one_fold")
    llr = F.expr(
        "2 * own * ln(own / (own + other) / share) + 2 * coalesce(other * ln(other / (own + other) / (1 - share)), 0)"
    )
    significant = code_stats.filter(
        f"own * (1 - share) > {MIN_FREQUENCY_RATIO} * other * share"
    ).filter(llr > SIGNIFICANCE_THRESHOLD)
    rank = F.row_number().over(
        Window.partitionBy("fold", "label").orderBy(llr.desc(), "code")
    )
    top_codes = significant.select("fold", "label", rank.alias("rank"), "code").filter(
        F.col("rank") <= max_codes
    )

    content = defaultdict(bytes)
    for fold, label, _, code in sorted(top_codes.collect()):
        content[fold, label] += np.int64(code).tobytes()
    return [
        Dictionaries(content[fold, 0], content[fold, 1]) for fold in range(FOLDS + 1)
    ]


def _out_of_fold_features(
    sample: DataFrame, fold_dictionaries: list[Dictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's label and per-threshold features, using the dictionaries trained without its fold."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressors = [
            _build_compressors(dictionaries) for dictionaries in fold_dictionaries
        ]
        for batch in batches:
            batch_gains = (
                _window_gains(row["codes"], compressors[row["fold"]])
                for row in batch.to_pylist()
            )
            features = [
                [
                    _extract_features(gains, threshold).tolist()
                    for threshold in GAIN_THRESHOLDS
                ]
                for gains in batch_gains
            ]
            yield pa.record_batch(
                [batch["toxic"], pa.array(features)], ["toxic", "features"]
            )

    featurized = sample.select("toxic", "fold", "codes").mapInArrow(
        featurize_batches, "toxic int, features array<array<double>>"
    )
    rows = sorted(featurized.collect())
    return np.array([row.toxic for row in rows]), np.array(
        [row.features for row in rows]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _logistic_fit(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression by Newton's method with step halving, and return the loss and weights."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(40):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - RIDGE_PENALTY * weights
        )
        weights = min((weights + step / 2**halvings for halvings in range(5)), key=loss)
    return float(loss(weights)), tuple(weights.tolist())
