"""Exact top-k vector search with coarse-to-fine pruning on segment means and standard deviations.

Over a segment of ``n`` components, the squared distance of two vectors is at least ``n`` times the sum of the squared
differences of their means and of their standard deviations (Hwang, Han and Ahn, CVPR 2012). The norms are known, so
this lower bound on the distance gives an upper bound on the inner product. Candidates whose upper bound is below the
current k-th best score are pruned, and only those remaining after the finest level are scored exactly.

Queries and candidates are both partitioned into blocks, with one task per block pair. Neither side is broadcast.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

METRICS = ("inner_product", "euclidean")
# At each level, the PROBES * k candidates with the highest bounds are scored exactly to raise the pruning threshold.
PROBES = 4
_MAX_LONG = 2**63 - 1


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down to an integer. Return null for an invalid vector."""
    return F.when(
        is_valid_vector(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int = 10,
    metric: str = "inner_product",
    segment_lengths: Sequence[int] = (32, 8, 2),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the inner product or, for ``euclidean``, the
    negated squared distance. Scores of integer vectors are exact, but saturate at the limits of the 64-bit range.

    Ties go to the smaller ``vec_id``, and a query never matches its own id. Rows with a null id or an invalid vector
    are dropped. Shorter vectors are zero-padded. Duplicate ids keep their best score. With fewer than ``k``
    candidates, all of them are returned, so an empty input gives an empty result. Other columns are ignored.
    """
    if metric not in METRICS:
        raise ValueError(f"The metric must be one of {METRICS}.")
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    queries, candidates = (
        df.selectExpr(
            "bigint(vec_id) as vec_id",
            f"cast(embedding as array<{element_type}>) as embedding",
        ).filter(F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding")))
        for df in inputs
    )
    n_rows = _count_blocks(queries, block_bytes)
    n_cols = max(
        _count_blocks(candidates, block_bytes),
        queries.sparkSession.sparkContext.defaultParallelism // n_rows,
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return search_block(query_block, candidate_block, k, metric, segment_lengths)

    grid = _replicate_across_blocks(queries, "row", n_rows, "column", n_cols)
    grid = grid.cogroup(
        _replicate_across_blocks(candidates, "column", n_cols, "row", n_rows)
    )
    matches = grid.applyInArrow(
        search, f"query_id long, vec_id long, score {element_type}"
    )
    best_scores = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so that row distances lower-bound vector distances."""
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(padded), padded.shape[1] // length, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def search_block(
    queries: pa.Table, candidates: pa.Table, k: int, metric: str, lengths: Sequence[int]
) -> pa.Table:
    """Return the top ``k`` ids in a candidate block for each query in a query block."""
    combined = pa.concat_tables([candidates, queries], promote_options="default")
    ids = combined["vec_id"].to_numpy()
    vectors = _to_matrix(combined["embedding"].combine_chunks())
    levels = [segment_statistics(vectors, length) for length in lengths]
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    may_overflow = vectors.dtype.kind == "i" and squared_norms.max() >= _MAX_LONG / 8
    # Upper bound = factor * a level's inner product + one norm term per vector. The terms include a rounding tolerance.
    factor, norm_terms = (
        (1, 1e-9 * squared_norms)
        if metric == "inner_product"
        else (2, (1e-9 - 1) * squared_norms)
    )

    def score_top_k(
        query_idx: int, rows: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` distinct ids scoring at least ``threshold`` and their exact scores, best first."""
        candidate_vectors = (
            vectors[rows].astype(object) if may_overflow else vectors[rows]
        )
        if metric == "inner_product":
            scores = np.einsum("ij,j->i", candidate_vectors, vectors[query_idx])
        else:
            scores = -((candidate_vectors - vectors[query_idx]) ** 2).sum(axis=1)
        scores = (
            scores.clip(-_MAX_LONG, _MAX_LONG).astype(np.int64)
            if may_overflow
            else scores
        )
        candidate_ids = ids[rows[scores >= threshold]]
        scores = scores[scores >= threshold]
        order = np.lexsort((candidate_ids, -scores))
        order = order[
            np.sort(np.unique(candidate_ids[order], return_index=True)[1])[:k]
        ]
        return candidate_ids[order], scores[order]

    def compute_upper_bounds(
        level: np.ndarray, query_idx: int, rows: np.ndarray
    ) -> np.ndarray:
        # Gathering rows costs more than multiplying them, so index first only when few rows remain.
        products = (
            level[rows] @ level[query_idx]
            if 4 * len(rows) < len(level)
            else (level @ level[query_idx])[rows]
        )
        bounds = factor * products + norm_terms[rows] + norm_terms[query_idx]
        return bounds.clip(-_MAX_LONG, _MAX_LONG) if may_overflow else bounds

    results = [(ids[:0], ids[:0], vectors.ravel()[:0])]
    for query_idx in range(len(candidates), len(combined)):
        remaining, threshold = (
            np.flatnonzero(ids[: len(candidates)] != ids[query_idx]),
            -np.inf,
        )
        for level in levels:
            if len(remaining) > PROBES * k:
                bounds = compute_upper_bounds(level, query_idx, remaining)
                _, scores = score_top_k(
                    query_idx,
                    remaining[np.argpartition(-bounds, PROBES * k)[: PROBES * k]],
                    threshold,
                )
                threshold = float(scores[-1]) if len(scores) == k else threshold
                remaining = remaining[bounds >= threshold]
        top_ids, scores = score_top_k(query_idx, remaining, threshold)
        results.append((np.full(len(top_ids), ids[query_idx]), top_ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _count_blocks(vectors: DataFrame, block_bytes: int) -> int:
    total_bytes = vectors.agg(F.sum(8 * F.size("embedding") + 16)).first()[0]
    return math.ceil((total_bytes or 1) / block_bytes)


def _replicate_across_blocks(
    vectors: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
):
    """Hash-partition the distinct vectors into blocks and replicate them for every block of the other input."""
    block_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_blocks)).cast("int")
    df = vectors.distinct().withColumn(block_col, block_id)
    return df.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    ).groupBy("row", "column")
