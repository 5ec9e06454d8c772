"""Mix sources to target weights using Sainte-Lague apportionment.

A mix consists of blocks with equal word counts. In apportionment terms, blocks are seats and source targets are
votes: each block goes to the source with the highest quotient of its target divided by 1, 3, 5 and so on. Each
shard gets a whole number of blocks per source. To fill them, a source's documents are concatenated in a seeded order,
once per epoch, and split into blocks, so no document repeats until every document in its source has been sampled.

Only sizes are shuffled, never texts, and no rows are collected, so this scales to millions of sources or one huge one.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.llm.corpus import pack_columns, unpack_columns
from platbook.operators.ordering import with_offset, with_position
from platbook.operators.sizing import lookup_join, checkpoint_and_measure
from platbook.sources.workspace import checkpoint

# To limit rounding error, the requested block size is reduced if sources would average fewer blocks than this.
BLOCKS_PER_SOURCE = 256


class Mix(NamedTuple):
    """The sampling plan for a data mix.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, the sampled word count including repeats (``taken``), and the sampled spans (``pieces``), each
    ``(epoch, block, shard, first_word, words)``. ``quotas`` has the number of ``blocks`` per ``source`` and ``shard``.
    """

    documents: DataFrame
    quotas: DataFrame
    block_words: int
    seed: int


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by name with nulls last."""
    sources = checkpoint(
        docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    )
    numbered, _ = with_position(sources, ["unnamed", "source"], "place")
    weight = F.get(
        F.lit(list(map(float, weights))), (F.col("place") % len(weights)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: int = 1,
    shards: int = 8,
    block_words: int = 512,
    seed: int = 0,
) -> Mix:
    """Allocate ``volume`` times the word count of ``docs`` (``doc_id``, ``source``, ``text``) to sources by weight.

    ``weights`` has a ``weight`` per ``source``; sources without a positive weight are excluded. Each target is capped
    at ``max_epochs`` times the source's size, and the excess is redistributed to the other sources by weight. A
    source's last block is partial if the source is exhausted.

    Words are delimited by ASCII whitespace. Null texts have no words, null is treated as its own source, and duplicate
    rows are counted separately. Long texts span multiple blocks, and tied quotients go to the source that sorts first.
    Other columns are ignored, and input with no words yields an empty mix. The result depends only on the input rows
    and parameters.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    doc_sizes = checkpoint(
        docs.select(
            "doc_id",
            _null_safe_source_key().alias("key"),
            _sampling_hash(seed).alias("draw"),
            size.alias("size"),
        )
    )
    source_weights = weights.groupBy(_null_safe_source_key().alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    allocation_cols = {
        "weight": F.greatest("weight", F.lit(0.0)),
        "supply": F.col("source_size") * max_epochs,
    }
    sources, n_sources, _ = checkpoint_and_measure(sources.withColumns(allocation_cols))

    sources, total_words = _with_targets(sources, volume)
    block_words = max(
        1, min(block_words, int(total_words / BLOCKS_PER_SOURCE / max(n_sources, 1)))
    )
    max_blocks = F.expr(f"(supply + {block_words - 1}) div {block_words}")
    allocation = allocate_sainte_lague(
        sources.withColumns({"votes": F.col("target"), "limit": max_blocks}),
        round(total_words / block_words),
    )
    # Number seats consecutively across sources and assign them to shards round-robin to keep quotas balanced.
    allocation = with_offset(allocation, [], ["key"], "seats", "first_seat")
    allocation = checkpoint_and_measure(
        allocation.withColumn("words", F.least("supply", F.col("seats") * block_words))
    )

    source_shards = allocation.frame.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    quota = f"(seats + {shards - 1} - pmod(shard - first_seat, {shards})) div {shards} as blocks"
    doc_offsets = lookup_join(
        with_offset(doc_sizes, ["key"], ["draw", "doc_id"], "size", "offset"),
        allocation,
        ["key"],
    )
    documents = doc_offsets.withColumn(
        "pieces", _block_overlaps(max_epochs, block_words, shards, seed)
    ).selectExpr(
        "doc_id",
        "key.source",
        "draw",
        "size",
        "source_size",
        "target",
        "aggregate(pieces.words, 0L, (sum, words) -> sum + words) as taken",
        "words div greatest(source_size, 1) as whole_epochs",
        "pieces",
    )
    return Mix(
        documents,
        source_shards.selectExpr("key.source", "shard", quota),
        block_words,
        seed,
    )


def apply_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Sample and repeat rows of ``docs`` according to ``mix``, truncating each source's last row to fit its blocks.

    Rows are selected by comparing their sampling hash with their source's cutoff hash, so texts are not shuffled.
    Rows without words are dropped, and duplicates of the cutoff row split its words equally. Only ``text`` is modified.
    """
    partial_epoch_words = F.floor(F.avg(F.expr("taken - whole_epochs * size"))).alias(
        "words"
    )
    words_per_hash = mix.documents.groupBy(
        _null_safe_source_key().alias("key"), "whole_epochs", "draw", "size"
    ).agg(partial_epoch_words)
    last_sampled = F.max(
        F.when(F.col("words") > 0, F.struct("draw", "words", "size"))
    ).alias("last")
    cutoffs = words_per_hash.groupBy("key", "whole_epochs").agg(last_sampled)

    joined = lookup_join(
        pack_columns(docs, key=_null_safe_source_key(), draw=_sampling_hash(mix.seed)),
        cutoffs,
        ["key"],
    ).filter(F.col("row.text").rlike(r"\S"))
    epochs = F.expr("whole_epochs + if(draw <= last.draw, 1, 0)")
    repeated = joined.filter(epochs > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), epochs))
    )
    is_truncated = F.expr(
        "epoch > whole_epochs and draw = last.draw and last.words < last.size"
    )
    truncated_text = F.regexp_substr(
        "row.text", F.format_string(r"^(?:\s*+\S++){%d}+", "last.words")
    )
    return unpack_columns(
        repeated,
        {"text": F.when(is_truncated, truncated_text).otherwise(F.col("row.text"))},
    )


def allocate_sainte_lague(parties: DataFrame, seats: int) -> DataFrame:
    """Add the number of ``seats`` allocated to each party (``key``, ``votes``, ``limit``). Ties go to the smaller key.

    Allocations are capped at ``limit``, and parties without votes get no seats. Instead of assigning seats one by one,
    round the votes at two scales to get lower and upper bounds, then rank only the few quotients in between.
    """

    def rounded_seats(house_size: float) -> Column:
        return F.least(
            F.floor(F.col("votes") * (max(house_size, 0) / (total_votes or 1)) + 0.5),
            "limit",
        )

    def sum_column(column: Column) -> int:
        return parties.agg(F.sum(column)).first()[0] or 0

    n_parties, total_votes, capacity = (
        parties.filter("votes > 0")
        .agg(F.count("*"), F.sum("votes"), F.sum("limit"))
        .first()
    )
    seats = min(seats, capacity or 0)
    margin = n_parties
    while sum_column(rounded_seats(seats + margin)) < seats:
        margin *= 4
    min_seats = rounded_seats(seats - n_parties)
    max_seats = rounded_seats(seats + margin)
    candidate_seats = parties.filter(max_seats > min_seats).withColumn(
        "held", F.explode(F.sequence(min_seats, max_seats - 1))
    )
    quotients = candidate_seats.selectExpr("key", "-votes / (2 * held + 1) as rank")
    ranked, _ = with_position(quotients, ["rank", "key"], "place")
    extra_seats = (
        ranked.filter(F.col("place") < seats - sum_column(min_seats))
        .groupBy("key")
        .agg(F.count("*").alias("won"))
    )
    allocation = parties.join(extra_seats, "key", "left").withColumn(
        "seats", min_seats + F.coalesce("won", F.lit(0))
    )
    return checkpoint(allocation.drop("won"))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _with_targets(sources: DataFrame, volume: float) -> tuple[DataFrame, float]:
    """Return the sources with a ``target`` column, and the sum of the targets.

    Uses water-filling: the words per unit of weight increase until no additional source is exhausted.
    """
    requested_words = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight = 0.0
    while True:
        is_exhausted = F.col("supply") <= F.col("weight") * words_per_weight
        sums = F.sum(F.when(is_exhausted, F.col("supply"))), F.sum(
            F.when(~is_exhausted, F.col("weight"))
        )
        capped_words, remaining_weight = (
            value or 0 for value in sources.filter("weight > 0").agg(*sums).first()
        )
        if (
            not remaining_weight
            or (requested_words - capped_words) / remaining_weight <= words_per_weight
        ):
            target = F.least(
                F.col("weight") * words_per_weight, F.col("supply").cast("double")
            )
            return sources.withColumn("target", target), (
                requested_words if remaining_weight else capped_words
            )
        words_per_weight = (requested_words - capped_words) / remaining_weight


def _block_overlaps(
    max_epochs: int, block_words: int, shards: int, seed: int
) -> Column:
    """Return the spans where a document overlaps its source's blocks. The seed also sets the block-to-seat mapping."""
    seat = f"first_seat + pmod(block + pmod(xxhash64({seed}, key), seats), seats)"
    start = "epoch * source_size + offset"
    end = "least(epoch * source_size + offset + size, words)"
    return F.expr(f"""
        flatten(transform(filter(sequence(0, {max_epochs - 1}), epoch -> {start} < {end}), epoch ->
            transform(sequence(({start}) div {block_words}, ({end} - 1) div {block_words}), block -> named_struct(
                'epoch', epoch,
                'block', block,
                'shard', int(({seat}) % {shards}),
                'first_word', greatest(block * {block_words} - ({start}), 0),
                'words', least((block + 1) * {block_words}, {end}) - greatest(block * {block_words}, {start})))))
    """)
