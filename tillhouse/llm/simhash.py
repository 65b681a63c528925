"""Near-duplicate detection with SimHash: texts are linked if their 64-bit fingerprints differ in only a few bits.

Similar fingerprints are found through an embedding. A fingerprint is split into segments, and the popcount of each
is one coordinate of a point. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on the fingerprints' Hamming distance.

The range join on those points uses grids. Points within distance r differ along at most r axes, so if the axes are
partitioned into more than r groups, the points differ in at most r groups. There is one grid of unit cells for each
choice of r groups to omit, and every pair in range shares a cell in at least one grid. Candidate pairs in a cell are
filtered by Manhattan distance and then verified by Hamming distance.

Texts are never shuffled, and fingerprints are deduplicated before the join. Each cell emits a spanning forest instead
of all matching pairs. A skewed cell is salted into blocks that are linked independently. That connects nearly all of a
large near-duplicate cluster, so only members outside the largest component are then compared with the rest of the cell.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts
from tillhouse.llm.removal import anti_join_keys
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENT_BITS = 2
HASH_SEED = 42

# Grids are sized so that random fingerprints average at most MEAN_CELL_SIZE per cell. Skewed cells are split into
# blocks of about BLOCK_SIZE rows.
MEAN_CELL_SIZE, BLOCK_SIZE = 256, 1024


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        bits[row] = bit_counts > len(hashes) / 2
    return pa.array(np.packbits(bits).view(np.int64))


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's bigint fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. Repeated shingles count each time. A text shorter
    than a shingle is treated as one shingle; a null text or one without words has fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def popcount_embedding(fingerprint: Column, segment_bits: int = SEGMENT_BITS) -> Column:
    """Replace each segment of the fingerprint with its unary-encoded popcount.

    The Hamming distance between two unary numbers equals their absolute difference, so the Manhattan distance between
    two embedded points is the popcount of their XOR.
    """

    def encode_segment(offset: int) -> Column:
        count = F.bit_count(
            F.shiftrightunsigned(fingerprint, offset).bitwiseAND(2**segment_bits - 1)
        )
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), count) - 1, offset
        )

    return reduce(
        lambda acc, segment: acc.bitwiseOR(segment),
        map(encode_segment, range(0, 64, segment_bits)),
    )


def grid_masks(n_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the embedding bits of that grid's axes.

    Larger inputs use more and finer grids. This affects the cost of the join but never its result.
    """
    axes = [
        (2**segment_bits - 1 << offset) % 2**64 for offset in range(0, 64, segment_bits)
    ]
    if max_distance >= len(axes):
        raise ValueError(
            f"A distance of {max_distance} needs more segments than {len(axes)}"
        )
    p_match = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    n_groups = min(max_distance + 2, len(axes))
    while (
        n_groups < len(axes)
        and n_points * p_match ** (len(axes) * (1 - max_distance / n_groups))
        > MEAN_CELL_SIZE
    ):
        n_groups += 1
    masks = map(
        sum,
        combinations(
            [sum(axes[group::n_groups]) for group in range(n_groups)],
            n_groups - max_distance,
        ),
    )
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def assign_comparison_tiles(
    members: DataFrame, block_size: int, max_cells: int | None = None
) -> DataFrame:
    """Replicate each (``cell``, ``fingerprint``, ``component``) row to every ``tile`` in which it must be compared.

    Members of a cell's largest component are marked ``settled`` and need not be compared with each other. Any other
    pair in the cell shares a tile, which holds about two blocks at most.
    """
    sizes = members.groupBy("cell", "component").count().groupBy("cell")
    cells = sizes.agg(
        F.max(F.struct("count", "component")).alias("largest"),
        F.sum("count").alias("size"),
    ).selectExpr(
        "cell",
        "largest.component AS core",
        f"ceil(largest.count / {block_size}) AS core_blocks",
        f"ceil((size - largest.count) / {block_size}) AS loose_blocks",
    )
    cells = materialize(cells.filter("loose_blocks > 0"), known_bound=max_cells)
    members = lookup(members, cells, ["cell"], spread_by="fingerprint", how="inner")
    is_core = F.expr("component = core")
    non_core_blocks = F.col("loose_blocks")
    salt = F.xxhash64("fingerprint")
    block = F.when(is_core, non_core_blocks + F.pmod(salt, "core_blocks")).otherwise(
        F.pmod(salt, non_core_blocks)
    )
    n_candidate_blocks = F.when(is_core, non_core_blocks).otherwise(
        non_core_blocks + F.col("core_blocks")
    )
    other_blocks = F.array_remove(F.sequence(F.lit(0), n_candidate_blocks - 1), block)
    tiles = F.transform(
        other_blocks,
        lambda other: F.xxhash64(
            "cell", F.least(block, other), F.greatest(block, other)
        ),
    )
    return members.select(
        F.explode(tiles).alias("tile"),
        "fingerprint",
        "component",
        is_core.alias("settled"),
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with union-find and return each node's root. A set's root is its smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _spanning_forest(members: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of each tile's matching pairs. Input must be sorted by tile, ``settled`` rows last."""
    tiles, fingerprints, points = (
        column.to_numpy().view(np.uint64) for column in members.columns[:3]
    )
    roots = np.arange(len(tiles))
    rows = np.flatnonzero(~members["settled"].to_numpy(zero_copy_only=False)[:-1])
    offset = 1
    while len(rows := rows[tiles[rows] == tiles[rows + offset]]):
        in_range = rows[
            np.bitwise_count(points[rows] ^ points[rows + offset]) <= max_distance
        ]
        matches = in_range[
            np.bitwise_count(fingerprints[in_range] ^ fingerprints[in_range + offset])
            <= max_distance
        ]
        roots = _union_sets(roots, matches, matches + offset)
        offset += 1
        rows = rows[: np.searchsorted(rows, len(tiles) - offset)]
    non_roots = np.flatnonzero(roots != np.arange(len(tiles)))
    return pa.record_batch(
        {
            "a": members["node"].take(roots[non_roots]),
            "b": members["node"].take(non_roots),
        }
    )


def _emit_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of each tile. A tile can span batches, so each batch's last tile is buffered for the next."""
    buffered = []
    for batch in batches:
        members = pa.concat_batches([*buffered, batch])
        tiles = members["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        buffered = [members.slice(last_tile_start)]
        yield _spanning_forest(members.slice(0, last_tile_start), max_distance)
    for members in buffered:
        yield _spanning_forest(members, max_distance)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``.

    Values in the ``fingerprint`` column should be distinct. The input is read several times.
    """
    count = fingerprints.count()
    masks = grid_masks(count, max_distance, segment_bits)
    point = popcount_embedding(F.col("fingerprint"), segment_bits).alias("point")
    grid_points = fingerprints.select("fingerprint", point).withColumn(
        "mask", F.explode(F.lit(masks))
    )
    cells = grid_points.select(
        F.xxhash64("mask", F.expr("point & mask")).alias("cell"), "fingerprint"
    )
    max_skewed_cells = count * len(masks) // block_size
    skewed = (
        cells.groupBy("cell")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 2")
    )
    skewed = materialize(skewed, known_bound=max_skewed_cells)

    def build_edges(members: DataFrame, node_column: str, is_core: Column) -> DataFrame:
        members = members.repartition("tile").withColumns(
            {"node": F.col(node_column), "settled": is_core}
        )
        members = members.sortWithinPartitions("tile", "settled", "fingerprint")
        members = members.select("tile", "fingerprint", point, "node", "settled")
        edges = members.mapInArrow(
            partial(_emit_tile_edges, max_distance=max_distance), "a bigint, b bigint"
        )
        return edges.filter("a <> b").distinct()

    salted_cell = F.xxhash64(
        "cell", F.pmod(F.xxhash64("cell", "fingerprint"), "blocks")
    ).alias("tile")
    blocks = lookup(cells, skewed, ["cell"], spread_by="fingerprint").select(
        salted_cell, "fingerprint"
    )
    block_edges = build_edges(blocks, "fingerprint", F.lit(False))
    if skewed.isEmpty():
        return block_edges

    components = connected_components(block_edges).withColumnRenamed(
        "node", "fingerprint"
    )
    rows = lookup(cells, skewed, ["cell"], spread_by="fingerprint", how="inner").join(
        components, "fingerprint", "left"
    )
    rows = rows.select(
        "cell", "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )
    tiles = assign_comparison_tiles(materialize(rows), block_size, max_skewed_cells)
    return build_edges(tiles, "component", F.col("settled")).union(
        components.filter("fingerprint <> component")
    )


def _with_min_member_id(rows: DataFrame, **join_options: int) -> DataFrame:
    """Add ``first``: the minimum ``member`` in the connected component of each row's fingerprint."""
    checkpoint = partial(materialize, known_bound=rows.count())
    groups = checkpoint(
        rows.groupBy("fingerprint").agg(
            F.min("member").alias("first"), F.count("*").alias("rows")
        )
    )
    linked = connected_components(
        link_fingerprints(groups, **join_options)
    ).withColumnRenamed("node", "fingerprint")
    # Most rows are singletons, so exclude them from the joins below.
    duplicates = groups.join(linked, "fingerprint", "left").filter(
        "rows > 1 OR component IS NOT NULL"
    )
    duplicates = checkpoint(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    min_ids = checkpoint(
        duplicates.groupBy("component").agg(F.min("first").alias("first"))
    )
    duplicates = lookup(
        duplicates.select("fingerprint", "component"),
        min_ids,
        ["component"],
        spread_by="fingerprint",
    )
    grouped = lookup(
        rows,
        checkpoint(duplicates.drop("component")),
        ["fingerprint"],
        spread_by="member",
    )
    return grouped.withColumn("first", F.coalesce("first", "member"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    **join_options: int,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every input row, including duplicates.

    ``component_id`` is the smallest non-null id in the row's connected component. Null and empty texts have
    fingerprint 0 and therefore form one group. ``join_options`` are passed to ``link_fingerprints``.
    """
    rows = docs.select(
        F.col(id_column).alias("member"),
        simhash(text_column, shingle_words).alias("fingerprint"),
    )
    grouped = _with_min_member_id(
        materialize(rows), max_distance=max_distance, **join_options
    )
    return grouped.select(
        F.col("member").alias(id_column),
        "fingerprint",
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    **join_options: int,
) -> DataFrame:
    """Keep exactly one row, with all columns, per ``near_duplicate_groups`` group. Reads ``docs`` at least twice.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the text; among rows
    with the same id and text, an arbitrary one is kept.
    """
    doc_id = docs[id_column]
    member = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(docs[text_column]).alias("text"),
    )
    rows = materialize(
        docs.select(
            member.alias("member"),
            simhash(text_column, shingle_words).alias("fingerprint"),
        )
    )
    members = (
        _with_min_member_id(rows, max_distance=max_distance, **join_options)
        .groupBy("member", "first")
        .count()
    )
    duplicates = members.filter("member <> first OR count > 1").selectExpr(
        "member", "member = first AS stays"
    )
    duplicates = materialize(duplicates, known_bound=rows.count())
    unique_docs = anti_join_keys(docs, member, duplicates.select("member"))
    tied_keys = duplicates.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = docs.join(tied_keys, member == tied_keys["member"], "left_semi")
    return unique_docs.union(tied_docs.dropDuplicates([id_column, text_column]))
