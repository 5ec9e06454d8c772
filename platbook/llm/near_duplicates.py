"""Near-duplicate detection: LSH on HyperMinHash bands, sketch-based filtering, then exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated into one *node*, so exact duplicates add no further cost.
2. The sketch registers are split into bands. The first node with a given band is its *hub*, and a hub's *cell*
   contains all nodes with any of those bands. Any two nodes that share a band therefore share a cell, and candidate
   pairs are never materialized.
3. Each cell is compared within one task, as a *tile*: first by sketch only, then by full text for the remaining
   candidates. The task emits only the edges that merge two components.
4. An oversized cell is split into blocks, each compared with the hub in its own tile, which merges a large group of
   near duplicates in linear time. Members still in different components are then compared across blocks, unless
   they share too few shingles with other components to reach the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.llm.corpus import pack_columns, unpack_columns
from platbook.llm.hyperminhash import (
    BUCKETS,
    band_width,
    densify,
    filter_candidates,
    build_shingle_sets,
    build_sketches,
)
from platbook.llm.words import counts_to_offsets, split_batches
from platbook.operators.bloom import bloom_lookup_join
from platbook.operators.components import connected_components, build_star_edges
from platbook.operators.sizing import SizedFrame, lookup_join, checkpoint_and_measure
from platbook.sources.workspace import checkpoint

# Approximate block capacity, in documents for short texts or shingles for long ones. A tile has at most two blocks.
BLOCK_DOCUMENTS = 200
BLOCK_SHINGLES = 1_000_000

# Join key that identifies a text even when its doc_id is not unique.
_TEXT_KEY = ["doc_id", "text_hash"]
_TILE = ["cell", "block", "other_block"]


def find_near_duplicate_groups(
    docs: DataFrame, *, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    Two documents share an edge if the Jaccard similarity of their word shingles is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component, and ``kept`` is true if that is the row's own id.
    Edges are verified on the full shingle sets; a pair exactly at the threshold is missed with probability at most
    ``hyperminhash.MAX_FALSE_NEGATIVE_RATE``.

    Rows with no words or a null id have no edges and are kept. Rows with duplicate ids are each evaluated on their
    own text and get their own result. Long texts are not truncated, other columns are ignored, and empty input
    returns no rows. ``docs`` is scanned again to fetch the candidates' texts.
    """
    return (
        _NearDuplicateSearch(docs, threshold, shingle_words).groups().drop("text_hash")
    )


def drop_near_duplicates(
    docs: DataFrame, *, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the first document of each group, with all columns. Rows with the same id and text are deduplicated."""
    groups = (
        _NearDuplicateSearch(docs, threshold, shingle_words)
        .groups()
        .filter("doc_id is not null")
    )
    key_stats = groups.groupBy(*_TEXT_KEY).agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_keys = checkpoint_and_measure(
        key_stats.filter("not kept or rows > 1").drop("rows")
    )
    keyed = pack_columns(
        docs, doc_id=F.col("doc_id").cast("long"), text_hash=F.xxhash64("text")
    )
    flagged = bloom_lookup_join(keyed, duplicate_keys, _TEXT_KEY)
    deduplicated = flagged.filter("kept is null")
    if not duplicate_keys.frame.filter("kept").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("kept").dropDuplicates(_TEXT_KEY)
        )
    return unpack_columns(deduplicated)


def _block_fraction() -> Column:
    return 1 / BLOCK_DOCUMENTS + F.col("n_shingles") / BLOCK_SHINGLES


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("cell", "node"), F.col(block_count_col))


def _find_cross_component_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur in more than one ``component``."""
    flagged = rows.groupBy(column).agg(
        F.expr("min(component) != max(component) as several")
    )
    return flagged.filter("several").select(column)


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of each cell, replicating the hub to all of them."""
    blocks = F.when(F.expr("node = cell"), F.expr("sequence(0, blocks - 1)")).otherwise(
        F.array(_assign_block("blocks"))
    )
    assigned = members.withColumn("block", F.explode(blocks))
    return assigned.withColumns(
        {"other_block": F.col("block"), "component": F.col("node")}
    )


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a cell, except pairs within its largest component (the core)."""
    component_sizes = members.groupBy("cell", "component").agg(
        F.sum(_block_fraction()).alias("size")
    )
    cell_stats = component_sizes.groupBy("cell").agg(
        F.count("*").alias("groups"),
        F.expr("max(struct(size, component)).component as core"),
        F.expr("ceil(max(size)) as core_blocks"),
        F.expr("greatest(ceil(sum(size) - max(size)), 1) as other_blocks"),
    )
    joined = lookup_join(members, cell_stats.filter("groups > 1"), ["cell"], "inner")
    in_core = F.expr("component = core")
    own_block = F.when(
        in_core, F.col("other_blocks") + _assign_block("core_blocks")
    ).otherwise(_assign_block("other_blocks"))
    partner_count = F.col("other_blocks") + F.when(in_core, 0).otherwise(
        F.col("core_blocks")
    )
    paired = joined.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), partner_count - 1))
    )
    return paired.withColumns(
        {
            "block": F.least(own_block, "partner"),
            "other_block": F.greatest(own_block, "partner"),
        }
    )


def _filter_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the rows of a tile whose sketches indicate a possible match in another component."""
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint16
    ).reshape(-1, BUCKETS)
    sizes = tile["n_shingles"].to_numpy()
    components = tile["component"].to_numpy()
    is_candidate = np.zeros(len(tile), bool)
    for row in range(len(tile)):
        if not is_candidate[row]:
            matches = filter_candidates(
                registers,
                sizes,
                row,
                np.flatnonzero(components != components[row]),
                threshold,
            )
            is_candidate[matches] = is_candidate[row] = len(matches) > 0
    return tile.drop_columns(["registers", "n_shingles"]).filter(pa.array(is_candidate))


def _find_verified_edges(
    tile: pa.Table, threshold: float, shingle_words: int
) -> pa.Table:
    """Return a spanning forest of the verified matches in a tile. Rows that are already connected are not compared."""
    sets = build_shingle_sets(tile["text"].combine_chunks(), shingle_words)
    registers = build_sketches(sets)
    sizes = np.array([len(shingles) for shingles in sets])
    unique_shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets, in_current_set = np.split(
        shingle_ids, counts_to_offsets(sizes)[1:-1]
    ), np.zeros(len(unique_shingles), bool)
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    cutoff, edges = Fraction(str(threshold)), []
    for row in range(len(sets) - 1):
        unconnected = row + np.flatnonzero(components[row:] != components[row])
        if len(unconnected):
            in_current_set[sets[row]] = True
            for other in filter_candidates(
                registers, sizes, row, unconnected, threshold
            ).tolist():
                if components[other] != components[row]:
                    overlap = int(np.count_nonzero(in_current_set[sets[other]]))
                    if overlap * cutoff.denominator >= cutoff.numerator * (
                        len(sets[row]) + len(sets[other]) - overlap
                    ):
                        components[components == components[other]] = components[row]
                        edges.append((row, other))
            in_current_set[sets[row]] = False
    return pa.table(list(nodes[np.array(edges, np.int64).reshape(-1, 2).T]), ["a", "b"])


@dataclass(frozen=True)
class _NearDuplicateSearch:
    docs: DataFrame
    threshold: float
    shingle_words: int

    def groups(self) -> DataFrame:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        sketches = checkpoint(self._sketches())
        first_doc = F.min(F.struct(*_TEXT_KEY, "n_shingles", "registers")).alias(
            "first"
        )
        by_fingerprint = sketches.filter("fingerprint is not null").groupBy(
            "fingerprint"
        )
        distinct = by_fingerprint.agg(first_doc, F.count("*").alias("copies")).select(
            "fingerprint", "copies", "first.*"
        )
        nodes = checkpoint_and_measure(
            distinct.withColumn("node", F.monotonically_increasing_id())
        ).frame

        grouped = lookup_join(nodes, self._components(self._cells(nodes)), ["node"])
        grouped = grouped.filter("copies > 1 or component is not null")
        grouped = checkpoint(
            grouped.selectExpr(
                "fingerprint", "doc_id", "coalesce(component, node) as group"
            )
        )
        min_doc_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component"))
        labels = lookup_join(grouped, min_doc_ids, ["group"]).select(
            "fingerprint", "component"
        )
        labelled = lookup_join(sketches, labels, ["fingerprint"]).withColumn(
            "component_id", F.coalesce("component", "doc_id")
        )
        return labelled.selectExpr(
            *_TEXT_KEY, "n_shingles", "component_id", "doc_id <=> component_id as kept"
        )

    def _texts(self) -> DataFrame:
        return self.docs.select(
            F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
        )

    def _texts_of(self, keys: DataFrame) -> DataFrame:
        """Join the document text onto ``keys``, which must be distinct."""
        return bloom_lookup_join(
            self._texts(), keys, _TEXT_KEY, "inner"
        ).dropDuplicates(_TEXT_KEY)

    def _sketches(self) -> DataFrame:
        """Compute each row's sketch and 128-bit shingle set fingerprint (null if the row has no words or no id)."""
        shingle_words = self.shingle_words

        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = build_shingle_sets(batch["text"], shingle_words)
                yield pa.record_batch(
                    {
                        **{name: batch[name] for name in _TEXT_KEY},
                        "n_shingles": [len(shingles) for shingles in sets],
                        "fingerprint": [
                            xxhash.xxh3_128_digest(shingles) for shingles in sets
                        ],
                        "registers": [
                            registers.tobytes()
                            for registers in densify(build_sketches(sets))
                        ],
                    }
                )

        schema = "doc_id long, text_hash long, n_shingles long, fingerprint binary, registers binary"
        valid_fingerprint = F.expr(
            "if(n_shingles > 0 and doc_id is not null, fingerprint, null)"
        )
        return (
            self._texts()
            .mapInArrow(sketch_batches, schema)
            .withColumn("fingerprint", valid_fingerprint)
        )

    def _cells(self, nodes: DataFrame) -> DataFrame:
        """Return one row per cell member, with its sketch and the number of ``blocks`` in the cell."""
        band_bytes = 2 * band_width(self.threshold)
        offsets = nodes.withColumn(
            "at",
            F.expr(
                f"explode(sequence(1, {2 * BUCKETS - band_bytes + 1}, {band_bytes}))"
            ),
        )
        bands = offsets.selectExpr(
            "node", f"xxhash64(at, substring(registers, at, {band_bytes})) as band"
        )
        cells = (
            build_star_edges(bands, "band", "node")
            .groupBy("a")
            .agg(F.collect_set("b"))
            .toDF("node", "cells")
        )
        joined = checkpoint(
            lookup_join(nodes.drop("fingerprint", "copies"), cells, ["node"], "inner")
        )
        members = joined.withColumn("cell", F.explode("cells")).drop("cells")
        oversized = (
            members.groupBy("cell")
            .agg(F.ceil(F.sum(_block_fraction())).alias("blocks"))
            .filter("blocks > 1")
        )
        return lookup_join(members, oversized, ["cell"]).fillna(1, "blocks")

    def _components(self, members: DataFrame) -> SizedFrame:
        components = checkpoint_and_measure(
            connected_components(self._links(_build_hub_tiles(members)))
        )
        candidates = lookup_join(members.filter("blocks > 1"), components, ["node"])
        candidates = candidates.withColumn("component", F.coalesce("component", "node"))
        unresolved_cells = checkpoint_and_measure(
            _find_cross_component_values(candidates, "cell")
        )
        if unresolved_cells.rows == 0:
            return components
        candidates = checkpoint(
            lookup_join(candidates, unresolved_cells, ["cell"], "left_semi")
        )
        new_edges = checkpoint_and_measure(
            self._links(_build_cross_block_tiles(self._able_to_link(candidates)))
        )
        return (
            checkpoint_and_measure(
                connected_components(new_edges.frame.union(components.frame))
            )
            if new_edges.rows
            else components
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        threshold = self.threshold
        shingle_words = self.shingle_words
        columns = [*_TILE, *_TEXT_KEY, "node", "component"]
        sketches_by_tile = tiles.select(*columns, "n_shingles", "registers").groupBy(
            *_TILE
        )
        schema = ", ".join(f"{name} long" for name in columns)
        candidates = sketches_by_tile.applyInArrow(
            lambda tile: _filter_tile_candidates(tile, threshold), schema
        )
        node_tiles = candidates.groupBy(*_TEXT_KEY, "node", "component").agg(
            F.collect_list(F.struct(*_TILE)).alias("tiles")
        )
        texts_by_tile = (
            self._texts_of(node_tiles)
            .select(F.inline("tiles"), "node", "component", "text")
            .groupBy(*_TILE)
        )
        return texts_by_tile.applyInArrow(
            lambda tile: _find_verified_edges(tile, threshold, shingle_words),
            "a long, b long",
        )

    def _able_to_link(self, members: DataFrame) -> DataFrame:
        """Keep members sharing enough shingles with other components to match. Shared boilerplate is not enough."""
        shingle_words = self.shingle_words

        def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = [
                    shingles.view(np.int64)
                    for shingles in build_shingle_sets(batch["text"], shingle_words)
                ]
                yield batch.select([*_TEXT_KEY, "component"]).append_column(
                    "shingles", pa.array(sets)
                )

        texts = self._texts_of(members.select(*_TEXT_KEY, "component").distinct())
        shingled = texts.mapInArrow(
            add_shingles,
            "doc_id long, text_hash long, component long, shingles array<long>",
        )
        occurrences = checkpoint(shingled).select(
            *_TEXT_KEY, "component", F.explode("shingles").alias("shingle")
        )
        shared = lookup_join(
            occurrences,
            _find_cross_component_values(occurrences, "shingle"),
            ["shingle"],
            "left_semi",
        )
        with_counts = lookup_join(
            members,
            shared.groupBy(*_TEXT_KEY).agg(F.count("*").alias("shared")),
            _TEXT_KEY,
            "inner",
        )
        return with_counts.filter(
            F.col("shared") >= F.floor(self.threshold * F.col("n_shingles"))
        )
