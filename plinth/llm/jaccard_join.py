"""Exact Jaccard self-join on word n-grams, using k-wise prefix filtering (Wang et al., 2016).

Tokens are shingles, ordered by ascending frequency. If a similar set can miss at most t of a set's tokens,
the two must share one of the first t + 1. That standard prefix filter produces long posting lists for
frequent tokens, so tokens are grouped into classes by the number of sets that contain them. Rare tokens are
indexed individually, and class-k tokens as k-combinations, which far fewer sets share. To share no combination
of n tokens, another set must miss n - k + 1 of them. The prefix is extended until these counts sum to t + 1.

1. Texts with identical shingle sets are deduplicated into one node. A node with more than t unique tokens
   has only unique tokens in its prefix and is pruned. This eliminates most nodes.
2. Token frequencies are counted over the remaining nodes, and each prefix combination becomes a bucket key.
3. Each bucket member is verified against a single hub node, which connects a near-duplicate group of any
   size in linear time. Buckets that still span multiple components are then searched for missing edges.

`find_similarity_clusters` needs only enough edges to connect each cluster. `find_similar_pairs` returns them all.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plinth.errors import SettingsError
from plinth.functions.sql import (
    Sql,
    derive_columns,
    project,
    aggregate_by,
    explode_rows,
)
from plinth.llm import linking
from plinth.llm.arrays import (
    lengths_to_offsets,
    compute_row_digests,
    distinct_per_row,
    to_list_array,
    offsets_to_row_indices,
    cumcount_sorted,
    concat_ranges,
    splitmix64,
    split_batches,
)
from plinth.llm.components import connected_components
from plinth.llm.frames import DOCUMENT_KEY, Store, materialize, working_tables
from plinth.llm.words import NOT_SPACE, shingles, split_words

# Sample size for finding a node's unique tokens, as a multiple of the number a similar set may miss. Pruning
# on a sample is safe, and unique tokens outside the sample are caught later when all tokens are counted.
_TOKEN_SAMPLE_FACTOR = 2.5


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Shingle size, similarity threshold and token frequency classes for the join."""

    shingle_words: int = 3
    min_percent: int = 90
    # Tokens with a frequency above the first limit are indexed in pairs, above the second in triples, and so on.
    class_limits: tuple[int, ...] = (16, 1024)

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.min_percent <= 100:
            raise SettingsError(
                "a join needs shingle_words >= 1 and min_percent from 1 to 100"
            )
        if list(self.class_limits) != sorted(self.class_limits):
            raise SettingsError("class_limits must ascend")

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes and their row offsets, after ASCII lowercasing."""
        return distinct_per_row(
            *shingles(split_words(pc.ascii_lower(texts), NOT_SPACE), self.shingle_words)
        )

    def combinations(
        self,
        tokens: np.ndarray,
        frequencies: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        scales: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (set index, bucket, remaining) for each token combination in each set's prefix.

        `tokens` holds only the tokens shared with other sets, while `sizes` are the full set sizes. Two similar
        sets at the same scale always share a bucket. In their first shared bucket, either set's `remaining`
        is an upper bound on their overlap.
        """
        set_idx = offsets_to_row_indices(offsets)
        rarest_first = np.lexsort((tokens, frequencies, set_idx))
        tokens = tokens[rarest_first].view(np.uint64)
        frequencies = frequencies[rarest_first]

        # Hash-partition each class so that a partition gets only a few prefix tokens, and combine tokens within a
        # partition. This keeps the combination count linear in set size. The smallest sets use single tokens only.
        min_sizes = 1 << scales.astype(np.int64)
        n_classes = len(self.class_limits) + 1
        n_partitions = np.maximum(
            min_sizes
            * min(100 - self.min_percent, self.min_percent // n_classes)
            // 200,
            1,
        )
        can_combine = (
            100 * n_partitions * (n_classes * (n_classes - 1) // 2)
            < self.min_percent * min_sizes
        )
        token_class = (
            np.searchsorted(self.class_limits, frequencies) * can_combine[set_idx]
        )
        partition = (
            lengths_to_offsets(n_partitions)[set_idx]
            + (tokens >> 1).view(np.int64) % n_partitions[set_idx]
        )
        group_order = np.argsort(partition * n_classes + token_class, kind="stable")
        rank_in_group = np.empty(len(tokens), np.int64)
        rank_in_group[group_order] = cumcount_sorted(
            (partition * n_classes + token_class)[group_order]
        )

        # Each token that completes a combination adds one to the tokens another set must miss to share no bucket.
        completes_combination = rank_in_group >= token_class
        cumulative_misses = lengths_to_offsets(completes_combination)
        remaining = np.diff(offsets)[set_idx] - (
            cumulative_misses[:-1] - cumulative_misses[offsets[set_idx]]
        )
        in_prefix = completes_combination & (
            100 * remaining >= self.min_percent * sizes[set_idx]
        )

        pos = np.flatnonzero(in_prefix[group_order])
        last_idx = group_order[pos]
        bucket = tokens[last_idx]
        for depth in range(n_classes - 1):
            needs_more = token_class[last_idx] > depth
            n_choices = np.where(needs_more, rank_in_group[group_order[pos]], 1)
            pos, last_idx, bucket, needs_more = (
                np.repeat(arr, n_choices) for arr in (pos, last_idx, bucket, needs_more)
            )
            pos = pos - concat_ranges(1, n_choices) * needs_more
            bucket = np.where(
                needs_more, splitmix64(bucket) + tokens[group_order[pos]], bucket
            )
        return set_idx[last_idx], bucket.view(np.int64), remaining[last_idx]


class JaccardJoinResult(NamedTuple):
    """Full output of the join. Texts with identical shingle sets are represented by their smallest id."""

    pairs: DataFrame
    """One row per similar pair of representatives, smaller id first: doc_id, other_id, n_shared, n_union."""
    members: DataFrame
    """One row per input row: doc_id, n_shingles, representative_id, and n_links (the number of other similar rows)."""


def find_similarity_clusters(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the smallest id in its connected component) for each row.

    Two texts match if the Jaccard similarity of their shingle sets is at least `min_percent` percent. Words are
    split on ASCII whitespace, and texts are never truncated. A text with fewer words than a shingle forms a
    single shingle; a null text or one with no words matches nothing. Duplicate rows and rows that share an id
    are all returned, and are matched on text alone. Null ids sort last. Other columns are ignored, and empty
    input gives an empty result.
    """
    with working_tables(docs.sparkSession) as store:
        profiles, nodes, sets = _deduplicate_shingle_sets(docs, config, store)
        hub_pairs = store(
            _pair_entries_with_hubs(
                store(_build_inverted_index(sets, config, store)), config, store
            )
        )
        components = connected_components(
            linking.confirmed(hub_pairs, sets, config.min_percent), store
        )
        components = linking.merge_similar_components(
            hub_pairs.drop("other"), sets, components, config.min_percent, store
        )

        clustered = linking.assign_representatives(profiles, nodes, components, store)
        return materialize(
            project(
                clustered,
                doc_id="document.doc_id",
                n_shingles="size",
                component_id="leader.doc_id",
            )
        )


def find_similar_pairs(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> JaccardJoinResult:
    """Return all similar pairs. See `find_similarity_clusters` for the matching rules and edge cases.

    Texts with identical shingle sets are counted rather than paired. Distinct sets are paired, so n near-duplicates
    can produce n^2/2 pairs; these are computed in tiles of bounded size. A text with no words is its own representative.
    """
    with working_tables(docs.sparkSession) as store:
        profiles, nodes, sets = _deduplicate_shingle_sets(
            docs, config, store, copies="count(*)"
        )
        edges = store(
            linking.find_all_edges(
                store(_build_inverted_index(sets, config, store)),
                sets,
                config.min_percent,
                store,
            )
        )
        endpoints = nodes.select("node", "document", "copies")
        doc_edges = store(
            edges.join(endpoints, "node").join(
                endpoints.toDF("other", "other_document", "other_copies"), "other"
            )
        )
        pairs = project(
            derive_columns(
                doc_edges,
                ids="array_sort(array(document.doc_id, other_document.doc_id))",
            ),
            doc_id="ids[0]",
            other_id="ids[1]",
            n_shared="overlap",
            n_union="sizes - overlap",
        )

        neighbor_counts = explode_rows(
            doc_edges,
            [],
            [
                {"node": "node", "met": "other_copies"},
                {"node": "other", "met": "copies"},
            ],
        )
        node_degrees = nodes.join(
            aggregate_by(neighbor_counts, ["node"], met="sum(met)"), "node", "left"
        )
        set_stats = store(
            project(
                node_degrees,
                "digest",
                leader="document",
                n_links="copies - 1 + coalesce(met, 0)",
            )
        )
        members = project(
            profiles.join(set_stats, "digest", "left"),
            doc_id="document.doc_id",
            n_shingles="size",
            representative_id="coalesce(leader, document).doc_id",
            n_links="coalesce(n_links, 0)",
        )
        return JaccardJoinResult(materialize(pairs), materialize(members))


def _deduplicate_shingle_sets(
    docs: DataFrame, config: JaccardJoinConfig, store: Store, **extra_aggs: Sql
) -> tuple[DataFrame, ...]:
    """Return the row profiles, one node per distinct set (with any `extra_aggs`), and the candidate nodes' shingle sets."""
    texts = project(docs, "text", document=DOCUMENT_KEY)
    profiles = store(_compute_profiles(texts, config))
    base_aggs = {
        "document": linking.FIRST_DOCUMENT,
        "size": "first(size)",
        "witnesses": "first(witnesses)",
    }
    distinct_sets = aggregate_by(
        profiles.filter("size > 0"), ["digest"], **base_aggs, **extra_aggs
    )
    nodes = store(derive_columns(distinct_sets, node="monotonically_increasing_id()"))
    candidates = store(
        nodes.select("node", "document").join(
            _find_isolated_nodes(nodes, config), "node", "left_anti"
        )
    )
    return (
        profiles,
        nodes,
        store(linking.compute_shingle_sets(texts, candidates, config.shingle_sets)),
    )


def _compute_profiles(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each row's document key, set size, set digest and `witnesses` (its tokens in a fixed hash range)."""
    max_sample_hash = np.uint64(
        min(
            int(2**64 * _TOKEN_SAMPLE_FACTOR * (100 - config.min_percent) / 100),
            2**64 - 1,
        )
    )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens, offsets = config.shingle_sets(batch["text"])
            sample_idx = np.flatnonzero(tokens <= max_sample_hash)
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "size": np.diff(offsets),
                    "digest": compute_row_digests(tokens, offsets),
                    "witnesses": to_list_array(
                        tokens[sample_idx].view(np.int64),
                        np.searchsorted(sample_idx, offsets),
                    ),
                }
            )

    schema = f"document {linking.DOCUMENT_KEY_TYPE}, size bigint, digest binary, witnesses array<bigint>"
    return texts.mapInArrow(profile_batches, schema)


def _find_isolated_nodes(nodes: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return the nodes with too many unique sampled tokens to be similar to any other node."""
    sampled_tokens = project(nodes, "node", token="explode(witnesses)")
    unique_tokens = aggregate_by(
        sampled_tokens, ["token"], holders="count(*)", node="min(node)"
    ).filter("holders = 1")
    unique_counts = aggregate_by(unique_tokens, ["node"], own="count(*)").join(
        nodes.select("node", "size"), "node"
    )
    return unique_counts.filter(
        f"size - own < {linking.min_required_overlap('size', config.min_percent)}"
    ).select("node")


def _build_inverted_index(
    sets: DataFrame, config: JaccardJoinConfig, store: Store
) -> DataFrame:
    """Return index entries (bucket, scale, node, size, remaining, merit). `merit` grows with a node's token frequencies."""
    tokens = project(
        sets, "node", size="bigint(size(shingles))", token="explode(shingles)"
    )
    shared_tokens = store(
        aggregate_by(tokens, ["token"], holders="count(*)").filter("holders > 1")
    )
    node_tokens = aggregate_by(
        tokens.join(shared_tokens, "token"),
        ["node", "size"],
        held="collect_list(struct(token, holders))",
    )
    candidates = node_tokens.filter(
        f"size(held) >= {linking.min_required_overlap('size', config.min_percent)}"
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_hashes, frequencies = (
                field.to_numpy() for field in batch["held"].flatten().flatten()
            )
            offsets = lengths_to_offsets(batch["held"].value_lengths().to_numpy())
            sizes = batch["size"].to_numpy()
            row, bucket, remaining = config.combinations(
                token_hashes, frequencies, offsets, sizes, batch["scale"].to_numpy()
            )
            hub_score = (
                np.add.reduceat(
                    (1024 * np.log2(frequencies)).astype(np.int64), offsets[:-1]
                )
                // sizes
            )
            node_columns = {
                name: batch[name].take(row) for name in ("scale", "node", "size")
            }
            yield pa.record_batch(
                {
                    "bucket": bucket,
                    **node_columns,
                    "remaining": remaining,
                    "merit": hub_score[row],
                }
            )

    schema = "bucket bigint, scale int, node bigint, size bigint, remaining bigint, merit bigint"
    return linking.explode_size_scales(candidates, config.min_percent).mapInArrow(
        index_batches, schema
    )


def _pair_entries_with_hubs(
    entries: DataFrame, config: JaccardJoinConfig, store: Store
) -> DataFrame:
    """Pair entries with their bucket's hub (`other`), keeping those with enough `remaining` to match its smallest set."""
    bucket_keys = ["bucket", "scale"]
    bucket_stats = aggregate_by(
        entries,
        bucket_keys,
        members="count(*)",
        smallest="min(size)",
        other="max_by(node, (merit, node))",
    )
    joined = entries.join(store(bucket_stats.filter("members > 1")), bucket_keys)
    candidates = joined.filter(
        f"node != other AND {linking.meets_jaccard_threshold('remaining', 'size + smallest', config.min_percent)}"
    )
    return candidates.select(*bucket_keys, "node", "size", "remaining", "other")
