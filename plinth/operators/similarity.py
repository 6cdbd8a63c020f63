"""Exact top-k cosine similarity search with range filters.

Joining searches to their candidate listings would produce nearly a cross join within each city, so
those pairs are never materialized as rows. Listings are partitioned by market and price band into blocks
of bounded size. Each search is routed to the relevant blocks, and each block scores its searches by matrix
multiplication and emits only the top listings per search. Hot blocks are replicated, and each replica
handles a bounded shard of the searches.

When a price band spans several blocks, most of them are pruned. Listings are sorted along a Z-order
curve over their principal axes, so each block has a tight bounding box, and those boxes form the leaves
of a tree. A search descends the nearest branches first. After each round it expands only the boxes that
are closer than its worst match so far.

Z-ordering is the only step that sorts all listings. The index can be persisted, so that later searches
skip the sort and read only the partitions of the requested markets.
"""

import math
import sys
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.sql import Sql, derive_columns, lit, is_in, project, aggregate_by
from plinth.operators.box_tree import BoxTree, TreeTraversal
from plinth.operators.ordering import number_rows
from plinth.sources.files import Folder
from plinth.sources.scratch import materialize_for_join, create_small_table, stash
from plinth.sources.tables import Table

LISTINGS_PER_BLOCK = 32_768
SEARCHES_PER_SHARD = 8_192

_CELL_KEYS = ["market", "band"]
_BLOCK_KEYS = [*_CELL_KEYS, "block"]
_RANGE_FILTER_COLUMNS = ("price", "area")
_MATCH_SCHEMA = "search_id bigint, top_n int, row_id bigint, similarity double"

# Bounding box dimensions and approximate PCA sample size. The choice of axes affects pruning, not correctness.
_NUM_PRINCIPAL_AXES = 10
_PCA_SAMPLE_SIZE = 4096

# Boxes a search expands per tree level in each round. The last round expands all that are still within its radius.
_BLOCKS_PER_ROUND = (2, 6, None)

# Tolerance for floating-point error when comparing similarities.
_TOLERANCE = 1e-14

# Serialize this module with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ListingIndex:
    """Listings with their `band` and `block`. `axes` and `tree` are None if every price band fits in one block."""

    listings: DataFrame
    axes: np.ndarray | None = None
    tree: BoxTree | None = None

    @classmethod
    def build(
        cls, listings: DataFrame, listings_per_block: int = LISTINGS_PER_BLOCK
    ) -> Self:
        """Build an index from rows with row_id, market, price, area and vector. Other columns are preserved."""
        banded = derive_columns(listings, band=_price_band("price"))
        band_sizes = aggregate_by(banded, _CELL_KEYS, n="count(*)")
        count, max_band_size = aggregate_by(
            band_sizes, [], count="sum(n)", largest="coalesce(max(n), 0)"
        ).first()
        if max_band_size <= listings_per_block:
            return cls(derive_columns(banded, block="0L"))

        axes = _principal_axes(listings, count)
        z_ordered = number_rows(
            _with_position(banded, axes), [*_CELL_KEYS, "curve", "row_id"], into="place"
        )
        with_blocks = derive_columns(z_ordered, block=f"place DIV {listings_per_block}")
        tree = BoxTree.over(
            with_blocks,
            _CELL_KEYS,
            len(axes),
            _RANGE_FILTER_COLUMNS,
            math.ceil(max_band_size / listings_per_block) + 1,
        )
        return cls(project(with_blocks, *banded.columns, "block"), axes, tree)

    @classmethod
    def read(cls, folder: Folder, source: object = None) -> Self | None:
        """Load the index from a folder. Return None if it is missing or was written for a different `source`."""
        table = Table(folder)
        if not table.exists() or (metadata := table.notes())["source"] != source:
            return None
        if not metadata["levels"]:
            return cls(table.read())
        axes = np.array(metadata["axes"])
        levels = [materialize_for_join(table.read(name)) for name in metadata["levels"]]
        return cls(
            table.read(),
            axes,
            BoxTree(levels, _CELL_KEYS, len(axes), _RANGE_FILTER_COLUMNS),
        )

    def write(self, folder: Folder, source: object = None) -> None:
        """Atomically overwrite the index in a folder. `source` is any JSON value identifying the version of the listings."""
        levels = {
            f"boxes_{level}": boxes
            for level, boxes in enumerate(self.tree.levels if self.tree else ())
        }
        metadata = {
            "source": source,
            "levels": list(levels),
            "axes": self.axes.tolist() if levels else None,
        }
        rows = self.listings if levels else self.listings.hint("rebalance", "market")
        Table(folder, partition_by=["market"]).replace(rows, metadata, **levels)

    def only(self, markets: Collection[str]) -> Self:
        """Filter the index to the given markets. For a persisted index, this prunes all other partitions."""
        return replace(self, listings=self.listings.filter(is_in("market", markets)))

    def search(
        self,
        searches: DataFrame,
        max_top_n: int,
        min_similarity: float,
        per_shard: int = SEARCHES_PER_SHARD,
    ) -> DataFrame:
        """Return the top matches for each search. See `find_most_similar` for the input and output schemas."""
        valid_searches = stash(
            searches.filter("price_from <= price_to AND area_from <= area_to")
        )
        visits = derive_columns(
            valid_searches,
            band=f"explode(sequence({_price_band('price_from')}, {_price_band('price_to')}))",
        )
        search_blocks = partial(
            _best_of_blocks,
            max_top_n=max_top_n,
            min_similarity=min_similarity,
            per_shard=per_shard,
        )
        if self.tree is None:
            return search_blocks(derive_columns(visits, block="0L"), self.listings)

        traversal = TreeTraversal(self.tree, visits)
        projected_searches = stash(
            _with_position(valid_searches, self.axes).drop("vector", "curve")
        )
        top_matches = _rank_matches(
            create_small_table(searches.sparkSession, [], _MATCH_SCHEMA), max_top_n
        )
        for beam_width in _BLOCKS_PER_ROUND:
            thresholds = project(
                top_matches.filter("rank = top_n"), "search_id", worst="similarity"
            )
            squared_radius = (
                f"2 - 2 * coalesce(worst, {lit(min_similarity)}) + {lit(_TOLERANCE)}"
            )
            candidate_blocks = traversal.next_blocks(
                derive_columns(
                    projected_searches.join(thresholds, "search_id", "left"),
                    squared_reach=squared_radius,
                ),
                beam_width,
            )
            new_matches = search_blocks(
                stash(
                    candidate_blocks.drop("market").join(valid_searches, "search_id")
                ),
                self.listings,
            )
            top_matches = stash(
                _rank_matches(top_matches.unionByName(new_matches), max_top_n)
            )
        return top_matches


def find_most_similar(
    searches: DataFrame,
    listings: DataFrame,
    max_top_n: int,
    min_similarity: float,
    listings_per_block: int = LISTINGS_PER_BLOCK,
    searches_per_shard: int = SEARCHES_PER_SHARD,
) -> DataFrame:
    """Return each search's `top_n` most similar listings within its market and its price and area ranges.

    `searches` has search_id, market, price_from, price_to, area_from, area_to, top_n and vector;
    `listings` has row_id, market, price, area and vector. Prices must be positive. The result has
    search_id, top_n, row_id, similarity and a 1-based `rank`, with ties broken by the lower row_id.
    """
    index = ListingIndex.build(listings, listings_per_block)
    return index.search(searches, max_top_n, min_similarity, searches_per_shard)


def _price_band(price: Sql) -> Sql:
    """Bucket prices on a log2 scale. Prices beyond the range of doubles are clamped to the outermost bands."""
    return f"int(least(greatest(floor(log2({price})), -1100), 1100))"


def _principal_axes(listings: DataFrame, count: int) -> np.ndarray:
    """Return the principal components of a sample of the normalized listing vectors, one per row."""
    sample = listings.filter(
        f"pmod(xxhash64(row_id), {count}) < {_PCA_SAMPLE_SIZE}"
    ).select("vector")
    vectors = _l2_normalize(sample.limit(2 * _PCA_SAMPLE_SIZE).toArrow()["vector"])
    return np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False).Vh[
        :_NUM_PRINCIPAL_AXES
    ]


def _with_position(rows: DataFrame, axes: np.ndarray) -> DataFrame:
    """Add `position`, the normalized vector projected onto the axes, and `curve`, its Z-order key."""

    def project_and_encode(vectors: pa.Array) -> pa.Array:
        positions = _l2_normalize(vectors) @ axes.T
        quantized = ((positions + 1) * 2**15).clip(0, 2**16 - 1).astype(">u2")
        bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(
            len(quantized), len(axes), 16
        )
        z_order_keys = np.packbits(
            bits.transpose(0, 2, 1).reshape(len(quantized), -1), axis=1
        )
        position_array = pa.FixedSizeListArray.from_arrays(
            positions.ravel(), len(axes)
        ).cast(pa.list_(pa.float64()))
        return pa.StructArray.from_arrays(
            [position_array, pa.array(map(bytes, z_order_keys), pa.binary())],
            ["position", "curve"],
        )

    position_struct = F.arrow_udf(
        project_and_encode, "position array<double>, curve binary"
    )("vector")
    return rows.withColumn("located", position_struct).select(
        *rows.columns, "located.*"
    )


def _best_of_blocks(
    visits: DataFrame,
    listings: DataFrame,
    max_top_n: int,
    min_similarity: float,
    per_shard: int,
) -> DataFrame:
    """Return each search's top matches in the blocks it is routed to. Blocks with no searches are not shuffled."""
    shard_counts = materialize_for_join(
        aggregate_by(visits, _BLOCK_KEYS, shards=f"ceil(count(*) / {per_shard})")
    )
    search_columns = (
        "search_id",
        "price_from",
        "price_to",
        "area_from",
        "area_to",
        "top_n",
        "vector",
    )
    sharded_searches = project(
        visits.join(shard_counts, _BLOCK_KEYS),
        *_BLOCK_KEYS,
        *search_columns,
        shard="pmod(xxhash64(search_id), shards)",
    )
    listing_columns = ("row_id", "price", "area", "vector")
    replicated_listings = project(
        listings.join(shard_counts, _BLOCK_KEYS),
        *_BLOCK_KEYS,
        *listing_columns,
        shard="explode(sequence(0L, shards - 1))",
    )
    matches = (
        sharded_searches.groupBy(*_BLOCK_KEYS, "shard")
        .cogroup(replicated_listings.groupBy(*_BLOCK_KEYS, "shard"))
        .applyInArrow(
            lambda searches, listings: _search_block(
                searches, listings, max_top_n, min_similarity
            ),
            _MATCH_SCHEMA,
        )
    )
    return _rank_matches(matches, max_top_n)


def _rank_matches(matches: DataFrame, max_top_n: int) -> DataFrame:
    ranked = derive_columns(
        matches,
        rank="row_number() OVER (PARTITION BY search_id ORDER BY similarity DESC, row_id)",
    )
    # The constant limit lets Spark drop excess matches before the shuffle.
    return ranked.filter(f"rank <= {max_top_n} AND rank <= top_n")


def _search_block(
    searches: pa.Table, listings: pa.Table, max_top_n: int, min_similarity: float
) -> pa.Table:
    """Return the top listings in one block for each search routed to it."""
    batch_results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if searches.num_rows and listings.num_rows:
        listings = _drop_excess_duplicates(listings.sort_by("row_id"), max_top_n)
        listing_vectors = _l2_normalize(listings["vector"])
        batch_size = max(1, 2**20 // listings.num_rows)
        for start in range(0, searches.num_rows, batch_size):
            search_idx, listing_idx, similarity = _best_matches(
                searches.slice(start, batch_size),
                listings,
                listing_vectors,
                min_similarity,
            )
            batch_results.append((search_idx + start, listing_idx, similarity))
    search_idx, listing_idx, similarity = map(np.concatenate, zip(*batch_results))
    matches = searches.select(["search_id", "top_n"]).take(search_idx)
    return matches.append_column(
        "row_id", listings["row_id"].take(listing_idx)
    ).append_column("similarity", [similarity])


def _best_matches(
    searches: pa.Table,
    listings: pa.Table,
    listing_vectors: np.ndarray,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the search indices, listing indices and similarities of each search's top matches."""
    search_vectors = _l2_normalize(searches["vector"])
    top_n = searches["top_n"].to_numpy()
    scores = search_vectors @ listing_vectors.T
    for name in _RANGE_FILTER_COLUMNS:
        low, high = (
            searches[f"{name}_{suffix}"].to_numpy()[:, None]
            for suffix in ("from", "to")
        )
        values = listings[name].to_numpy()
        scores[(values < low) | (values > high)] = -np.inf
    k = min(top_n.max(), len(listing_vectors))
    threshold = np.partition(scores, -k, axis=1)[:, [-k]].clip(min_similarity)
    search_idx, listing_idx = np.nonzero(scores >= threshold - _TOLERANCE)

    # Rescore row by row, because matrix multiplication can round identical listings differently.
    similarity = (
        (search_vectors[search_idx] * listing_vectors[listing_idx])
        .sum(axis=1)
        .clip(max=1)
    )
    order = np.lexsort((listing_idx, -similarity, search_idx))
    top_idx = order[
        (_rank_within_group(search_idx) < top_n[search_idx])
        & (similarity[order] >= min_similarity)
    ]
    return search_idx[top_idx], listing_idx[top_idx], similarity[top_idx]


def _drop_excess_duplicates(listings: pa.Table, max_top_n: int) -> pa.Table:
    """Keep the first `max_top_n` of each group of identical listings. They tie, so the rest can never be returned."""
    dedup_keys = np.column_stack(
        [
            _to_matrix(listings["vector"]),
            listings["price"].to_numpy(),
            listings["area"].to_numpy(),
        ]
    )
    _, group_ids = np.unique(
        dedup_keys.view(f"V{dedup_keys[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    return listings.take(
        np.sort(order[_rank_within_group(group_ids[order]) < max_top_n])
    )


def _rank_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors to unit length. Zero or infinite vectors become zero, so all their similarities are zero."""
    matrix = _to_matrix(vectors)
    with np.errstate(invalid="ignore"):
        scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        return np.nan_to_num(scaled / np.linalg.norm(scaled, axis=1, keepdims=True))
