"""An exact edit-distance self-join that uses blocking to avoid comparing all pairs in a group.

Two strings within distance ``k`` share a *segment*: if the shorter is split into ``k + 1`` segments, one appears
unchanged in the longer at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012). Strings that
share a rare segment are compared directly. A frequent segment, such as a legal suffix, is not selective enough and
produces an *oversized block* (identified by the ``crowd`` column). The segment and the block's common prefix and
suffix are removed, which never increases a pairwise distance, and the remainders are blocked again. Once they are
short, they are matched on a shared *deletion variant*, a string obtained from each by at most ``k`` deletions
(Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007).

Each string has many blocking keys, so the candidate join shuffles only hashes and ids, regardless of string length.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.sizing import lookup_join, checkpoint_and_measure
from platbook.sources.workspace import checkpoint

# Maximum block size. If more strings than this share a segment, they are not compared directly.
CROWDED_SEGMENT = 64
# The number of deletion variants is polynomial in string length, so they are only generated up to this length.
SHORT_TEXT_LENGTH = 16


def find_similar_pairs(
    frame: DataFrame, group_col: str, text: str, max_distance: int
) -> DataFrame:
    """Find all pairs of distinct strings in a group that are at most ``max_distance`` edits apart.

    Returns the group column, ``a``, ``b`` (the greater string) and ``distance``. Edits apply to single code points.
    """
    distinct_texts = (
        frame.select(F.col(group_col).alias("group"), F.col(text).alias("text"))
        .dropna()
        .distinct()
    )
    texts = checkpoint(distinct_texts.withColumn("id", F.monotonically_increasing_id()))
    blocking_keys = build_blocking_keys(texts, max_distance)
    anchors = blocking_keys.filter("anchor").selectExpr("key", "id as other_id")
    candidates = (
        blocking_keys.join(anchors.hint("merge"), "key")
        .filter("id != other_id")
        .selectExpr("least(id, other_id) as id", "greatest(id, other_id) as other_id")
        .distinct()
    )
    pairs = candidates.join(texts, "id").join(
        texts.toDF("group", "other", "other_id"), ["other_id", "group"]
    )
    scored_pairs = pairs.selectExpr(
        f"group as `{group_col}`",
        "least(text, other) as a",
        "greatest(text, other) as b",
        f"levenshtein(text, other, {max_distance}) as distance",
    )
    return scored_pairs.filter("distance > 0")


def build_blocking_keys(texts: DataFrame, k: int) -> DataFrame:
    """Build keys so that any two strings within ``k`` edits share one, with at least one side flagged as ``anchor``."""
    # Each string probes for anchors (the indexed side) of the same length or ``shorter`` by up to k.
    pending = texts.selectExpr(
        "xxhash64(group) as crowd",
        "id",
        "text",
        f"explode(sequence(0, {k})) as shorter",
    )
    pending = pending.withColumn("anchor", F.col("shorter") == 0)
    key_frames = []
    while True:
        segments = _build_segment_keys(pending, k)
        block_sizes = segments.groupBy("key").agg(
            F.count("*").alias("texts"), F.bool_or("anchor").alias("anchored")
        )
        oversized_blocks = checkpoint_and_measure(
            block_sizes.filter(F.col("texts") > CROWDED_SEGMENT).drop("texts")
        )
        if oversized_blocks.rows == 0:
            return reduce(
                DataFrame.union, key_frames, segments.select("key", "id", "anchor")
            )
        flagged = lookup_join(segments, oversized_blocks, ["key"])
        stripped = _strip_common_affixes(
            checkpoint(flagged.filter("anchored").distinct())
        )
        key_frames.append(
            flagged.filter("anchored is null").select("key", "id", "anchor")
        )
        key_frames.append(_build_deletion_keys(stripped.filter("short"), k))
        pending = stripped.filter("not short")


def _strip_common_affixes(blocks: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix, and flag whether all of its remainders are ``short``."""

    def common_prefix_length(text: str) -> str:
        char_matches = f"zip_with(split(min({text}), ''), split(max({text}), ''), (a, b) -> a <=> b and a != '')"
        return f"int(array_position(array_append({char_matches}, false), false)) - 1"

    affix_lengths = blocks.groupBy("key").agg(
        F.expr(f"{common_prefix_length('text')} as head"),
        F.expr(
            f"least({common_prefix_length('reverse(text)')}, min(length(text)) - ({common_prefix_length('text')})) as tail"
        ),
        F.expr("max(length(text)) as longest"),
    )
    remainder = "substring(text, head + 1, length(text) - head - tail)"
    is_short = f"longest - head - tail <= {SHORT_TEXT_LENGTH}"
    joined = lookup_join(blocks, affix_lengths, ["key"])
    return joined.selectExpr(
        "key as crowd",
        "id",
        f"{remainder} as text",
        "shorter",
        "anchor",
        f"{is_short} as short",
    )


def _build_segment_keys(texts: DataFrame, k: int) -> DataFrame:
    """Build a key for each substring that could match an anchor's segment, and remove that substring from ``text``."""
    segment_shifts = ", ".join(
        f"struct({segment} as piece, {shift} as shift)"
        for segment in range(k + 1)
        for shift in range(-segment, segment + 1)
    )
    exploded = texts.selectExpr(
        "*", "length(text) - shorter as length", f"inline(array({segment_shifts}))"
    )
    # The shift of the first unchanged segment is bounded by both the edits before it and the edits after it.
    start, stop = (
        f"int(length * {segment} div {k + 1} + shift)"
        for segment in ("piece", "(piece + 1)")
    )
    candidates = exploded.filter(f"length >= 0 and abs(shorter - shift) <= {k} - piece")
    return candidates.selectExpr(
        f"xxhash64(crowd, length, piece, substring(text, {start} + 1, {stop} - {start})) as key",
        "id",
        f"concat(left(text, {start}), right(text, length(text) - {stop})) as text",
        "shorter",
        "anchor and shift = 0 as anchor",
    )


def _build_deletion_keys(texts: DataFrame, k: int) -> DataFrame:
    """Build a key for every variant of each string with at most ``k`` characters deleted."""
    # A small input explodes into many keys, so Spark must not size these partitions by input bytes.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = texts.repartition(num_partitions, "id").selectExpr(
        "crowd", "id", "anchor", "text as rest", "1 as cut"
    )
    # Deletions are applied left to right. A position past the end is a no-op.
    positions = "if(cut > length(rest), array(), sequence(cut, length(rest)))"
    for _ in range(k):
        variants = variants.withColumn(
            "cut", F.expr(f"explode(array_append({positions}, length(rest) + 1))")
        )
        variants = variants.withColumn(
            "rest", F.expr("concat(left(rest, cut - 1), substring(rest, cut + 1))")
        )
    return checkpoint(
        variants.selectExpr("xxhash64(crowd, rest) as key", "id", "anchor").distinct()
    )
