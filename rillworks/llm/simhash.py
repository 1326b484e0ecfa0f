"""Find near-duplicate groups with SimHash and a range join on a segment-popcount embedding.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segment
popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
points never exceeds the Hamming distance between their fingerprints. A grid range join finds
candidate pairs within the radius, and only their fingerprints are compared.

A single grid over all axes would have to probe too many neighbouring cells, so the join uses
several grids, each over a subset of the axes. Points within radius r differ on at most r axes, and
the subsets are chosen so that any r axes are excluded from some grid, in which the two points share
a cell. More and finer grids are used as the point count grows, which keeps the cells small.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from rillworks.llm.arrays import sizes_to_run_ids, concat_ranges
from rillworks.llm.documents import map_slices, select_texts
from rillworks.llm.words import Words
from rillworks.operators.components import find_connected_components
from rillworks.operators.hubs import GROUP_SIZE, aggregate_by_key, join_group_aggregates
from rillworks.operators.parallelism import get_shuffle_partitions
from rillworks.storage import materialize

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Wider segments discard more of the fingerprint, so more unrelated points collide in a cell.
SEGMENT_BITS = 2

# Larger cells are salted into parts of about this size, and each pair of parts is joined separately.
CELL_POINTS = 1024

_MAX_GRIDS = 500
_POINTS_PER_GROUP = 200_000


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component is
    identified by its smallest ``doc_id``. Null texts and texts with no words have fingerprint zero
    and are matched like any other. Duplicate rows get the same result. Fingerprints are
    deduplicated before the join.
    """
    fingerprints = materialize(
        compute_fingerprints(documents, shingle_words), "fingerprints"
    )
    points = materialize(
        aggregate_by_key(fingerprints, "fingerprint", node=F.min("doc_id")), "points"
    )
    point_count, row_count = points.agg(count("*"), F.sum(GROUP_SIZE)).first()
    roots = find_connected_components(
        find_spanning_edges(points, point_count, max_distance), "node", "peer"
    )
    components = points.join(roots, "node", "left").select(
        "fingerprint", GROUP_SIZE, coalesce("root", "node").alias("component_id")
    )
    return join_group_aggregates(
        fingerprints, components, "fingerprint", row_count or 0
    ).select("doc_id", "fingerprint", "component_id")


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per near-duplicate group, with the smallest ``doc_id`` and all input columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    return documents.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint`` of each document.

    A bit is set if it is set in the XXH64 hashes of more than half of the text's shingles. Shingles
    are ASCII-lowercased word n-grams, including duplicates. A non-empty text with fewer than
    ``shingle_words`` words is a single shingle.
    """
    hash_batch = partial(_fingerprint_batch, shingle_words)
    return map_slices(
        select_texts(documents), hash_batch, "doc_id long, fingerprint long"
    )


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"], fold_case=True)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    doc_indexes = sizes_to_run_ids(shingle_counts)
    shingles = words.phrases(
        concat_ranges(words.first[:-1], shingle_counts), widths[doc_indexes]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(doc_indexes),
    )

    # Count set bits eight positions at a time, using a per-document histogram of each hash byte.
    byte_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = np.hstack(
        [
            np.bincount(doc_indexes * 256 + values, minlength=256 * len(batch)).reshape(
                -1, 256
            )
            @ byte_bits
            for values in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return {"doc_id": batch["doc_id"], "fingerprint": bits.view("<i8").ravel()}


def embed_fingerprint(fingerprint: Column, segment_bits: int = SEGMENT_BITS) -> Column:
    """Replace each segment of the fingerprint with its unary-encoded popcount.

    The Manhattan distance between two points then equals the Hamming distance of their encodings.
    """
    one = lit(1).cast("long")
    segment_mask = 2**segment_bits - 1
    coordinates = []
    for shift in range(0, BITS, segment_bits):
        popcount = bit_count(
            shiftrightunsigned(fingerprint, shift).bitwiseAND(segment_mask)
        )
        coordinates.append(
            shiftleft(call_function("shiftleft", one, popcount) - 1, shift)
        )
    return reduce(lambda left, right: left.bitwiseOR(right), coordinates)


def build_grid_masks(
    point_count: int, radius: int, segment_bits: int = SEGMENT_BITS
) -> list[int]:
    """Return one signed bitmask per grid, selecting that grid's axes from the embedding.

    Axes are assigned round-robin to bands, with one grid for each way to omit ``radius`` bands.
    Bands are added until at most ``CELL_POINTS / 4`` unrelated points are expected per cell.
    """
    axis_count = BITS // segment_bits
    if BITS % segment_bits or segment_bits > BITS // 2 or not 0 <= radius < axis_count:
        raise ValueError(
            "segments must divide the fingerprint and outnumber the differing bits"
        )
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    band_count = min(radius + 2, axis_count)
    while (
        band_count < axis_count
        and math.comb(band_count + 1, radius) <= _MAX_GRIDS
        and point_count * collision_prob ** (axis_count * (1 - radius / band_count))
        > CELL_POINTS / 4
    ):
        band_count += 1
    band_masks = [
        sum(
            2**segment_bits - 1 << axis * segment_bits
            for axis in range(band, axis_count, band_count)
        )
        for band in range(band_count)
    ]
    masks = [sum(subset) for subset in combinations(band_masks, band_count - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_spanning_edges(
    points: DataFrame,
    point_count: int,
    radius: int,
    segment_bits: int = SEGMENT_BITS,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Return (``node``, ``peer``) edges giving the same components as all pairs within ``radius``.

    ``points`` has ``node`` and ``fingerprint`` columns. Each task reduces its matching pairs to a
    spanning forest, so a large near-duplicate group produces about one edge per member.
    """
    masks = build_grid_masks(point_count, radius, segment_bits)
    grids = explode(array(*(lit(mask).cast("long") for mask in masks))).alias("grid")
    point = embed_fingerprint(col("fingerprint"), segment_bits).alias("point")
    cell_assignments = (
        points.select("node", "fingerprint", point)
        .select("*", grids)
        .withColumn("cell", xxhash64("grid", col("point").bitwiseAND(col("grid"))))
    )
    skewed_cells = (
        cell_assignments.groupBy("cell")
        .agg(ceil(count("*") / cell_points).alias("parts"))
        .filter(col("parts") > 1)
    )
    part_count = coalesce("parts", lit(1))
    salt = pmod(xxhash64("fingerprint"), part_count)
    other_salt = col("other")
    tiles = (
        cell_assignments.join(
            materialize(skewed_cells, "crowded-cells"), "cell", "left"
        )
        .withColumn("other", explode(sequence(lit(0), part_count - 1)))
        .withColumn(
            "tile",
            xxhash64("cell", least(salt, other_salt), greatest(salt, other_salt)),
        )
    )
    group_count = max(
        point_count * len(masks) // _POINTS_PER_GROUP,
        get_shuffle_partitions(points.sparkSession),
    )
    return (
        tiles.select(
            "node",
            "fingerprint",
            "point",
            "tile",
            pmod("tile", group_count).alias("group"),
        )
        .groupBy("group")
        .applyInArrow(lambda table: _join_tiles(table, radius), "node long, peer long")
    )


def _join_tiles(table: pa.Table, radius: int) -> pa.Table:
    """Self-join all tiles at once by comparing points n rows apart within a tile, for each n."""
    table = table.sort_by("tile")
    tiles = table["tile"].to_numpy()
    points, fingerprints = (
        table[name].to_numpy().view(np.uint64) for name in ("point", "fingerprint")
    )
    nodes, node_indexes = np.unique(table["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(table))
    remaining_in_tile = np.searchsorted(tiles, tiles, "right") - left - 1
    for offset in range(1, remaining_in_tile.max() + 1):
        left = left[remaining_in_tile[left] >= offset]
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= radius
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= radius
        ]
        roots = _union_sets(
            roots, node_indexes[matches], node_indexes[matches + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "peer": nodes[roots[has_parent]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with union-find; ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
