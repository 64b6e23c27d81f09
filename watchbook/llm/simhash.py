"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

A fingerprint is embedded as a *point* whose coordinates are the popcounts of its segments. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints, and a range join on the points misses no pair.

The axes are divided among ``max_distance // 2 + 1`` grids of unit cells. Points within range cannot
be two steps apart in every grid, so in at least one they fall in the same or adjacent cells. Each
point is therefore a *resident* (build side) of its own cell and a *visitor* (probe side) of that
cell and those one step below it. Candidate visitor-resident pairs are filtered by Manhattan
distance first, then by exact Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from watchbook.llm.batches import (
    Batches,
    Columns,
    group_start_mask,
    map_batches,
    map_texts,
    rebatch_by_group,
)
from watchbook.llm.components import EDGES, UnionFind, connected_components
from watchbook.llm.keys import DOC_KEY, document_key
from watchbook.llm.words import LOWERCASE_TABLE, TokenizedBatch
from watchbook.operators.skew import LookupTable, salted_join, get_task_count
from watchbook.workspace import materialize

_CELL_KEY = ["grid", "cell"]
_TILE_KEY = [*_CELL_KEY, "tile"]
_SHINGLE_BATCH_SIZE = 2**18


def _compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> Columns:
    words = TokenizedBatch(texts, LOWERCASE_TABLE)
    content, offsets = words.spaced()
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    shingles = np.concatenate(
        [words.windows(shingle_words), words.first[:-1][is_short]]
    )
    votes = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        starts = shingles[batch_start : batch_start + _SHINGLE_BATCH_SIZE]
        doc_indices = words.owners[starts]
        ends = np.minimum(starts + shingle_words, words.first[doc_indices + 1])
        ranges = zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
        hashes = np.array(
            [xxhash.xxh64_intdigest(content[a:b], seed) for a, b in ranges], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        doc_starts = np.flatnonzero(np.diff(doc_indices, prepend=-1))
        for doc_idx, doc_bits in zip(
            doc_indices[doc_starts], np.split(bits, doc_starts[1:])
        ):
            votes[doc_idx] += 2 * doc_bits.sum(axis=0, dtype=np.int32) - len(doc_bits)
    return {"fingerprint": np.packbits(votes > 0, bitorder="little").view("<i8")}


@dataclass(frozen=True)
class PopcountGrids:
    """Grid index over popcount embeddings for finding fingerprints within ``max_distance``.

    A point is stored in 64 bits, with each count unary-encoded within its segment. The Manhattan
    distance between two points is then the number of bits in which they differ.

    Attributes:
        segment_bits: Segment width, a divisor of 64. Wider segments discard more information, so
            more unrelated points share a cell. With 2, about four in a million random pairs become
            candidates.
    """

    max_distance: int = 3
    segment_bits: int = 2

    def __post_init__(self):
        if (
            64 % self.segment_bits
            or not 0 <= self.max_distance // 2 < 64 // self.segment_bits
        ):
            raise ValueError(
                "segments must divide 64 bits and outnumber half the distance"
            )

    def _segments(self) -> list[tuple[np.uint64, np.uint64]]:
        """Return the bit offset and mask of each segment."""
        base_mask = 2**self.segment_bits - 1
        shifts = range(0, 64, self.segment_bits)
        return [(np.uint64(shift), np.uint64(base_mask << shift)) for shift in shifts]

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Embed each unsigned fingerprint as a unary-encoded point."""
        unary = np.array(
            [2**count - 1 for count in range(self.segment_bits + 1)], np.uint64
        )
        points = np.zeros_like(fingerprints)
        for shift, mask in self._segments():
            points |= unary[np.bitwise_count(fingerprints & mask)] << shift
        return points

    def place(self, batches: Batches) -> Iterator[Columns]:
        """Assign each fingerprint to its own cell and the cells one step below, in every grid."""
        n_grids = self.max_distance // 2 + 1
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            points = self.embed(fingerprints.view(np.uint64))
            for grid in range(n_grids):
                axes = np.array([mask for _, mask in self._segments()[grid::n_grids]])[
                    :, None
                ]
                coords = points & np.bitwise_or.reduce(axes)
                cells = np.vstack(
                    [coords, coords & ~axes | (coords & axes) >> np.uint64(1) & axes]
                )
                is_resident = np.arange(len(cells)) == 0
                steps, rows = np.nonzero((cells != coords) | is_resident[:, None])
                yield {
                    "grid": np.full(len(rows), grid),
                    "cell": cells[steps, rows].view(np.int64),
                    "fingerprint": fingerprints[rows],
                    "is_resident": is_resident[steps],
                }

    def link(self, batches: Batches) -> Iterator[Columns]:
        """Compare each tile's probe and build rows, and yield a spanning forest of the matches."""
        for batch in rebatch_by_group(batches, _TILE_KEY):
            tiles = np.cumsum(group_start_mask(batch, _TILE_KEY))
            build_rows = np.flatnonzero(batch["is_resident"])
            probe_rows = np.flatnonzero(batch["is_visitor"])
            cursors = np.searchsorted(tiles[build_rows], tiles[probe_rows], "left")
            ends = np.searchsorted(tiles[build_rows], tiles[probe_rows], "right")
            forest = UnionFind(batch["fingerprint"].to_numpy())
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            points = self.embed(fingerprints)
            while (has_next := cursors < ends).any():
                probe_rows = probe_rows[has_next]
                cursors = cursors[has_next]
                ends = ends[has_next]
                left, right = probe_rows, build_rows[cursors]
                for codes in (points, fingerprints):
                    is_near = (
                        np.bitwise_count(codes[left] ^ codes[right])
                        <= self.max_distance
                    )
                    left, right = left[is_near], right[is_near]
                forest.unite(left, right)
                cursors += 1
            yield forest.edges()


def _tile_skewed_cells(cell_members: DataFrame, tile_size: int) -> DataFrame:
    """Split skewed cells into tiles, each pairing a block of probe rows with one of build rows."""
    skewed_cells = (
        cell_members.groupBy(*_CELL_KEY)
        .agg(
            expr(f"ceil(count_if(is_resident) / {tile_size}) AS n_rows"),
            expr(f"ceil(count(*) / {tile_size}) AS n_columns"),
        )
        .filter("n_columns > 1")
    )
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    is_resident = col("is_resident")
    tile_row, tile_column = (
        pmod(xxhash64("fingerprint"), n) for n in (n_rows, n_columns)
    )

    def assign_tile(
        tile: Column | int, is_build: Column | bool, is_probe: bool
    ) -> Column:
        fields = struct(lit(tile), lit(is_build), lit(is_probe))
        return fields.cast(
            "struct<tile: long, is_resident: boolean, is_visitor: boolean>"
        )

    probe_tiles = transform(
        array_repeat(lit(0), n_rows.cast("int")),
        lambda _, row: assign_tile(row * n_columns + tile_column, False, True),
    )
    build_tiles = transform(
        array_repeat(lit(0), when(is_resident, n_columns).otherwise(0).cast("int")),
        lambda _, column: assign_tile(tile_row * n_columns + column, True, False),
    )
    tiles = coalesce(
        concat(probe_tiles, build_tiles), array(assign_tile(0, is_resident, True))
    )
    return (
        LookupTable(skewed_cells, _CELL_KEY)
        .onto(cell_members)
        .select(*_CELL_KEY, "fingerprint", inline(tiles))
    )


def link_fingerprints(
    fingerprints: DataFrame,
    grids: PopcountGrids = PopcountGrids(),
    tile_size: int = 2048,
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values within ``grids.max_distance``.

    Redundant edges may be omitted, but the connected components are the same as with all pairs.
    """
    schema = "grid int, cell long, fingerprint long, is_resident boolean"
    # Each fingerprint fans out to dozens of rows, which AQE cannot predict when sizing partitions.
    repartitioned = fingerprints.select("fingerprint").repartition(
        get_task_count(fingerprints), "fingerprint"
    )
    tiles = _tile_skewed_cells(
        map_batches(repartitioned, grids.place, [], schema), tile_size
    )
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    return map_batches(sorted_tiles, grids.link, [], EDGES)


def _fingerprint_documents(docs: DataFrame, shingle_words: int, seed: int) -> DataFrame:
    fingerprint_fn = partial(
        _compute_fingerprints, shingle_words=shingle_words, seed=seed
    )
    keyed = docs.select(document_key(), "text")
    return materialize(map_texts(keyed, fingerprint_fn, [DOC_KEY], "fingerprint long"))


def _assign_component_roots(
    fingerprinted: DataFrame, grids: PopcountGrids, tile_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its smallest document key and component ``root``."""
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(DOC_KEY).alias(DOC_KEY))
    )
    roots = connected_components(link_fingerprints(distinct, grids, tile_size))
    return distinct.join(roots, expr("fingerprint = node"), "left").selectExpr(
        "fingerprint", DOC_KEY, "coalesce(root, fingerprint) AS root"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    grids: PopcountGrids = PopcountGrids(),
    seed: int = 42,
    tile_size: int = 2048,
) -> DataFrame:
    """Return a ``fingerprint`` and ``component_id`` per row of ``docs`` (``doc_id``, ``text``).

    A-Z is lowercased and text is split on ASCII whitespace. A bit of the fingerprint (16 hex
    digits) is set if it is set in more than half of the XXH64 hashes of the space-joined shingles,
    so a tie gives 0. A text shorter than ``shingle_words`` is a single shingle. A null or empty
    text has fingerprint zero and is matched like any other. ``component_id`` is the smallest id in
    the connected component, or null if all its ids are null. Duplicate rows are preserved, and
    other columns are ignored.

    Fingerprints are deduplicated before the join. ``tile_size`` limits how much of a skewed cell
    one task processes and does not affect the result.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words, seed)
    with_roots = materialize(_assign_component_roots(fingerprinted, grids, tile_size))
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min(f"{DOC_KEY}.doc_id").alias("component_id"))
    )
    component_lookup = salted_join(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    hex_expr = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    with_components = salted_join(fingerprinted, component_lookup, ["fingerprint"])
    return with_components.selectExpr(f"{DOC_KEY}.doc_id", hex_expr, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    grids: PopcountGrids = PopcountGrids(),
    seed: int = 42,
    tile_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by hashes of the other columns.
    """
    with_roots = _assign_component_roots(
        _fingerprint_documents(docs, shingle_words, seed), grids, tile_size
    )
    canonical_keys = (
        with_roots.groupBy("root").agg(F.min(DOC_KEY).alias(DOC_KEY)).select(DOC_KEY)
    )
    rows = docs.select(document_key(), struct("*").alias("row")).join(
        canonical_keys, DOC_KEY
    )
    row_number = F.row_number().over(
        Window.partitionBy(DOC_KEY).orderBy(xxhash64(to_json("row")))
    )
    return rows.withColumn("place", row_number).filter("place = 1").select("row.*")
