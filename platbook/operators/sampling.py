"""Small, deterministic row samples for manual inspection of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.ordering import with_position


def head_rows(frame: DataFrame, order: Sequence[str], num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows in the given order."""
    return frame.orderBy(*order).limit(num_rows)


def stride_sample(
    frame: DataFrame, order: Sequence[str], step: int, index_col: str
) -> DataFrame:
    """Return the rows at positions 0, ``step``, ``2 * step`` and so on, with the position in ``index_col``."""
    indexed, _ = with_position(frame, order, index_col)
    return indexed.filter(F.col(index_col) % step == 0)


def random_sample(
    frame: DataFrame, id_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Return a uniform random sample of exactly ``sample_size`` rows, or all rows if there are fewer.

    Rows are ordered by a hash of the seed and ``id_cols``, so the sample does not depend on the physical layout.
    """
    return frame.orderBy(F.xxhash64(F.lit(seed), *id_cols), *id_cols).limit(sample_size)
