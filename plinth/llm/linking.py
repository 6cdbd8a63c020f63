"""Linking similar sets that share a bucket, exactly, without making a row of every pair in it.

Texts with the same set are one *node*. `sets` is a frame of (node, shingles), and `components` one of
(node, component) as `connected_components` returns it. Only links between components can change anything,
so those are all that is looked for:

1. Buckets that hold nearly the same nodes are merged into one *cell*.
2. A cell is cut into tiles of bounded size, none of which pairs up its main component with itself.
3. A task compares a tile's nodes by parity bitmaps (Sandes et al., 2017). Every bit in which two of them
   differ stands for a shingle that only one set has, so what they rule out cannot link.
4. Each node's closest few candidates are confirmed on the full sets. That merges most components, and the
   steps repeat with more candidates until none is left over.
"""

import itertools
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plinth.functions.sql import Sql, derive_columns, project, aggregate_by
from plinth.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    cumcount_sorted,
    split_batches,
)
from plinth.llm.components import connected_components
from plinth.llm.frames import Store, hint_shuffle_hash

# The distinct 64-bit shingle hashes of each of a batch of texts, and their bounds.
type Shingling = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
FIRST_DOCUMENT = "min_by(document, (document.doc_id IS NULL, document))"

# One side of a tile has about this many nodes, and fewer if their bitmaps are over a kilobyte.
TILE_NODES = 1024

# How many candidates of a node are confirmed at first, and by what factor more each time after.
_FIRST_CANDIDATES = 16
_GROWTH_FACTOR = 8

# How many 64-bit words of bitmaps are compared at once.
_CHUNK_SIZE = 2**19


def meets_jaccard_threshold(overlap: Sql, sum_of_sizes: Sql, min_percent: int) -> Sql:
    """Whether overlap / union reaches the threshold, in whole numbers."""
    return f"{100 + min_percent}L * {overlap} >= {min_percent}L * ({sum_of_sizes})"


def min_required_overlap(size: Sql, min_percent: int) -> Sql:
    """How many of a set's shingles every similar set has."""
    return f"({min_percent}L * {size} + 99) DIV 100"


def explode_size_scales(nodes: DataFrame, min_percent: int) -> DataFrame:
    """Each row once per `scale`, the whole binary logarithm of a `size`: its own and those of smaller similar sets."""
    lowest, own = (
        f"length(bin({size})) - 1"
        for size in (min_required_overlap("size", min_percent), "size")
    )
    return derive_columns(nodes, scale=f"explode(sequence({lowest}, {own}))")


def compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, shingling: Shingling
) -> DataFrame:
    """The `sets` of some (node, document), from their texts. Storing all sets would outweigh the corpus."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            members, bounds = shingling(batch["text"])
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": to_list_array(members.view(np.int64), bounds),
                }
            )

    chosen = texts.join(hint_shuffle_hash(nodes), "document").dropDuplicates(
        ["document"]
    )
    return chosen.select("node", "text").mapInArrow(
        shingle, "node bigint, shingles array<bigint>"
    )


def compute_pair_overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distinct pairs (node, other), with the `overlap` of their full sets and the sum of their `sizes`."""
    distinct = pairs.select("node", "other").distinct()
    both = distinct.join(sets, "node").join(
        sets.toDF("other", "other_shingles"), "other"
    )
    overlap = "bigint(size(array_intersect(shingles, other_shingles)))"
    return project(
        both,
        "node",
        "other",
        overlap=overlap,
        sizes="size(shingles) + size(other_shingles)",
    )


def confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The distinct pairs (node, other) whose full sets are similar enough."""
    return (
        compute_pair_overlaps(pairs, sets)
        .filter(meets_jaccard_threshold("overlap", "sizes", min_percent))
        .select("node", "other")
    )


def assign_components(frame: DataFrame, components: DataFrame) -> DataFrame:
    return derive_columns(
        frame.join(components, "node", "left"), component="coalesce(component, node)"
    )


def assign_representatives(
    documents: DataFrame, nodes: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """For each (digest, document, size): document, size and the `leader`, the first document of its component."""
    grouped = store(
        assign_components(nodes.select("node", "digest", "document"), components)
    )
    leaders = store(aggregate_by(grouped, ["component"], leader=FIRST_DOCUMENT))
    leader_of_set = grouped.join(leaders, "component").select("digest", "leader")
    led = documents.select("digest", "document", "size").join(
        leader_of_set, "digest", "left"
    )
    return project(led, "document", "size", leader="coalesce(leader, document)")


def merge_similar_components(
    entries: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    min_percent: int,
    store: Store,
) -> DataFrame:
    """The components once every two similar sets that share a bucket and a scale are in the same one.

    `entries` has bucket, scale, node, size, and `remaining`: the most shingles that the node can have in
    common with a partner that no other bucket would find.
    """
    cells = store(
        _group_buckets_into_cells(store(assign_components(entries, components)), store)
    )
    if cells.isEmpty():
        return components
    members = store(_join_bitmaps(cells, sets))
    for attempt in itertools.count():
        allowed = _FIRST_CANDIDATES * _GROWTH_FACTOR**attempt
        found = _generate_candidate_pairs(
            assign_components(members, components), min_percent, allowed + 1, store
        )
        pairs = aggregate_by(found, ["node", "other"], distance="min(distance)")
        pairs = store(
            derive_columns(
                pairs,
                turn="row_number() OVER (PARTITION BY node ORDER BY distance, other)",
            )
        )
        most = aggregate_by(pairs, [], most="max(turn)").first().most
        if most:
            links = confirmed(pairs.filter(f"turn <= {allowed}"), sets, min_percent)
            components = connected_components(components.union(links), store)
        if not most or most <= allowed:
            return components


def find_all_edges(
    entries: DataFrame, sets: DataFrame, min_percent: int, store: Store
) -> DataFrame:
    """Every two similar sets that share a bucket and a scale, once and `measured`. Here no link stands for another."""
    cells = store(
        _group_buckets_into_cells(derive_columns(entries, component="node"), store)
    )
    members = derive_columns(store(_join_bitmaps(cells, sets)), component="node")
    found = _generate_candidate_pairs(members, min_percent, sys.maxsize, store)
    pairs = project(found, node="least(node, other)", other="greatest(node, other)")
    return compute_pair_overlaps(pairs, sets).filter(
        meets_jaccard_threshold("overlap", "sizes", min_percent)
    )


def _group_buckets_into_cells(placed: DataFrame, store: Store) -> DataFrame:
    """(cell, scale, node, size, remaining) for the buckets that span components.

    Buckets that overlap much mostly have the same member of lowest hash. Those of one such member are
    merged if that makes fewer pairs than they have apart.
    """
    buckets = aggregate_by(
        placed,
        ["bucket", "scale"],
        mates="count(*)",
        family="min(xxhash64(node, scale))",
        split="min(component) < max(component)",
    )
    entries = store(placed.join(store(buckets.filter("split")), ["bucket", "scale"]))
    families = aggregate_by(
        entries, ["family"], merged="pow(count(DISTINCT node), 2) <= sum(double(mates))"
    )
    celled = derive_columns(
        entries.join(store(families), "family"),
        cell="if(merged, family, xxhash64(bucket, scale))",
    )
    return aggregate_by(
        celled, ["cell", "scale", "node", "size"], remaining="max(remaining)"
    )


def _join_bitmaps(cells: DataFrame, sets: DataFrame) -> DataFrame:
    wanted = cells.select("node", "scale").distinct()
    return cells.join(
        _compute_bitmaps(sets.join(hint_shuffle_hash(wanted), "node")),
        ["node", "scale"],
    )


def _compute_bitmaps(sets: DataFrame) -> DataFrame:
    """(node, scale, bitmap). Each bit is the parity of the shingles that fall on it; there are 2 to 4 per shingle."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = 4 << batch["scale"].to_numpy().astype(np.int64).clip(min=4)
            sizes = batch["shingles"].value_lengths().to_numpy()
            bounds = lengths_to_offsets(widths)
            bits = np.repeat(bounds[:-1], sizes) + batch[
                "shingles"
            ].flatten().to_numpy() % np.repeat(widths, sizes)
            bitmaps = to_binary_array(
                np.packbits(np.bincount(bits, minlength=bounds[-1]) & 1), bounds // 8
            )
            yield pa.record_batch(
                {"node": batch["node"], "scale": batch["scale"], "bitmap": bitmaps}
            )

    return sets.mapInArrow(fold, "node bigint, scale int, bitmap binary")


def _generate_candidate_pairs(
    placed: DataFrame, min_percent: int, per_node: int, store: Store
) -> DataFrame:
    """(node, other, distance) for each node's closest possible partners of other components, tile by tile.

    The nodes outside a cell's main component fill its first blocks. Each of those meets every block.
    """
    cell = ["cell", "scale"]
    shares = aggregate_by(
        placed,
        [*cell, "component"],
        room=f"sum(greatest(pow(2, scale - 11), 1)) / {TILE_NODES}",
    )
    layout = aggregate_by(
        shares,
        cell,
        parts="count(*)",
        main="max_by(component, (room, component))",
        outer="greatest(ceil(sum(room) - max(room)), 1)",
        inner="ceil(max(room))",
    )
    dealt = derive_columns(
        placed.join(store(layout.filter("parts > 1")), cell),
        block="if(component = main, `outer` + pmod(xxhash64(node), `inner`), pmod(xxhash64(node), `outer`))",
    )
    met = derive_columns(
        dealt,
        partner="explode(sequence(0L, `outer` + if(component = main, 0, `inner`) - 1))",
    )
    # As one column, the key cannot be served by a partitioning on the cell, which would give one task all its tiles.
    tile = "struct(cell, scale, least(block, partner) AS left, greatest(block, partner) AS right)"
    tiles = project(
        met, "block", "node", "component", "size", "remaining", "bitmap", tile=tile
    )
    return tiles.groupBy("tile").applyInArrow(
        lambda rows: _find_tile_candidates(rows, min_percent, per_node),
        "node bigint, other bigint, distance bigint",
    )


def _find_tile_candidates(tile: pa.Table, min_percent: int, per_node: int) -> pa.Table:
    block, node, component, size, remaining = (
        tile[name].to_numpy().astype(np.int64)
        for name in ("block", "node", "component", "size", "remaining")
    )
    bitmaps = (
        flatten_bytes(tile["bitmap"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(tile), -1)
        .T
    )
    lefts, right = (
        np.flatnonzero(block == tile["tile"][0][side].as_py())
        for side in ("left", "right")
    )
    others = bitmaps.take(right, axis=1)[:, None]
    found = [np.empty((3, 0), np.int64)]
    step = max(_CHUNK_SIZE // max(others.size, 1), 1)
    for start in range(0, len(lefts), step):
        left = lefts[start : start + step]
        distances = np.bitwise_count(
            bitmaps.take(left, axis=1)[:, :, None] ^ others
        ).sum(axis=0, dtype=np.int32)
        row, column = np.nonzero(
            distances <= (size[left] * (100 - min_percent) // min_percent)[:, None]
        )
        a = left[row]
        b = right[column]
        distance = distances[row, column]
        overlap = np.minimum(
            (size[a] + size[b] - distance) // 2, np.minimum(remaining[a], remaining[b])
        )
        possible = (100 + min_percent) * overlap >= min_percent * (size[a] + size[b])
        once = (block[a] != block[b]) | (node[a] < node[b])
        kept = np.flatnonzero(possible & once & (component[a] != component[b]))
        closest = kept[np.lexsort((node[b[kept]], distance[kept], a[kept]))][
            cumcount_sorted(a[kept]) < per_node
        ]
        found.append(np.stack([node[a[closest]], node[b[closest]], distance[closest]]))
    return pa.table(list(np.hstack(found)), ["node", "other", "distance"])
