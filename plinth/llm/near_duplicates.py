"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Texts with identical sets map to one *node*, which is assigned to LSH buckets by its MinHash bands.
2. Each bucket member is compared only with the bucket's hub. This is linear in the bucket size and
   connects most duplicate groups, however large.
3. Where a bucket's members still span several components, prefix filtering finds any missing edges between
   them. The filter is ineffective on templated pages, whose shingles are all shared with many other pages.
   These are instead compared within their buckets using bitmaps, without materializing a row per pair.

Every edge is verified against the two full sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.sql import derive_columns, project, aggregate_by
from plinth.llm import linking
from plinth.llm.arrays import compute_row_digests, to_list_array, split_batches
from plinth.llm.components import connected_components
from plinth.llm.frames import (
    DOCUMENT_KEY,
    Store,
    materialize,
    hint_shuffle_hash,
    unique_column_name,
    working_tables,
)
from plinth.llm.minhash import MinHashConfig

# The member with the most bucket collisions is usually the original that the others were copied from.
_HUB = "max_by(node, (company, node))"

# Up to this many nodes outside a passage's main component are paired directly with the passage's other nodes.
_FEW_OUTSIDE = 32


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns doc_id, n_shingles, component_id (the smallest id in the connected component) and kept (whether
    doc_id equals component_id).

    A text shorter than the shingle length counts as one shingle. Null texts and texts without words match
    nothing, and long texts are not truncated. Duplicate rows and rows that share an id are all returned and
    are matched by text only. Null ids sort last. Empty input produces empty output.
    """
    return project(
        _find_representatives(docs, config),
        doc_id="document.doc_id",
        n_shingles="size",
        component_id="leader.doc_id",
        kept="document.doc_id <=> leader.doc_id",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row with the smallest id per group from `find_near_duplicate_groups`. Also drops duplicate rows."""
    key_col = unique_column_name(docs)
    duplicate_keys = (
        _find_representatives(docs, config)
        .filter("document != leader")
        .select(F.col("document").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, F.expr(DOCUMENT_KEY)).dropDuplicates(
        [key_col]
    )
    return distinct_docs.join(
        hint_shuffle_hash(duplicate_keys), key_col, "left_anti"
    ).drop(key_col)


def _find_representatives(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's document key, shingle set size and group representative (`leader`)."""
    texts = project(docs, "text", document=DOCUMENT_KEY)
    with working_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(texts, config))
        aggregations = {"document": linking.FIRST_DOCUMENT, "buckets": "first(buckets)"}
        distinct_sketches = aggregate_by(
            sketches.filter("size > 0"), ["digest"], **aggregations
        )
        nodes = store(
            derive_columns(distinct_sketches, node="monotonically_increasing_id()")
        )

        members = _get_bucket_members(nodes, store)
        candidate_nodes = nodes.select("node", "document").join(
            members, "node", "left_semi"
        )
        sets = store(
            linking.compute_shingle_sets(texts, candidate_nodes, config.shingle_sets)
        )
        hub_pairs = _pair_members_with_hubs(members, store)
        components = connected_components(
            linking.confirmed(hub_pairs, sets, config.min_percent), store
        )

        unresolved_sets = store(
            sets.join(
                hint_shuffle_hash(
                    _find_split_bucket_nodes(hub_pairs, components, store)
                ),
                "node",
            )
        )
        if not unresolved_sets.isEmpty():
            components = _resolve_missing_edges(
                unresolved_sets, hub_pairs, components, config, store
            )
        return materialize(
            linking.assign_representatives(sketches, nodes, components, store)
        )


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = config.shingle_sets(batch["text"])
            buckets = config.buckets(config.signatures(hashes, offsets))
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "size": np.diff(offsets),
                    "digest": compute_row_digests(hashes, offsets),
                    "buckets": to_list_array(
                        buckets.ravel().view(np.int64),
                        config.bands * np.arange(len(offsets)),
                    ),
                }
            )

    schema = f"document {linking.DOCUMENT_KEY_TYPE}, size bigint, digest binary, buckets array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _get_bucket_members(nodes: DataFrame, store: Store) -> DataFrame:
    """Return (bucket, node, company) for buckets of two or more nodes. `company` sums the node's bucket sizes."""
    entries = project(nodes, "node", bucket="explode(buckets)")
    shared_buckets = store(
        aggregate_by(entries, ["bucket"], members="count(*)").filter("members > 1")
    )
    members = entries.join(shared_buckets, "bucket")
    return store(
        project(
            members, "bucket", "node", company="sum(members) OVER (PARTITION BY node)"
        )
    )


def _pair_members_with_hubs(members: DataFrame, store: Store) -> DataFrame:
    """Return (bucket, node, other) for each non-hub member, where `other` is the bucket's hub."""
    hubs = store(aggregate_by(members, ["bucket"], other=_HUB))
    return store(members.join(hubs, "bucket").filter("node != other").drop("company"))


def _find_split_bucket_nodes(
    hub_pairs: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Return (node, component) for non-hub members that share a bucket with a non-hub member of another component."""
    labeled_pairs = linking.assign_components(hub_pairs, components)
    buckets = aggregate_by(
        labeled_pairs, ["bucket"], split="min(component) < max(component)"
    )
    return (
        labeled_pairs.join(store(buckets.filter("split")), "bucket", "left_semi")
        .select("node", "component")
        .distinct()
    )


def _resolve_missing_edges(
    unresolved_sets: DataFrame,
    hub_pairs: DataFrame,
    components: DataFrame,
    config: MinHashConfig,
    store: Store,
) -> DataFrame:
    """Find the missing edges between the unresolved sets and return the updated components.

    Pairs within a passage's main component are never generated: one side is always outside it. If many nodes
    are outside, they are first compared with the passage's top-ranked node, which merges most of them. If many
    still remain, joining on passage would approach a cross join, so passages are only used to select the nodes
    to compare within their buckets.
    """
    sets = unresolved_sets.drop("component")
    min_percent = config.min_percent

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        return connected_components(
            components.union(linking.confirmed(pairs, sets, min_percent)), store
        )

    candidates = _apply_positional_filter(
        _compute_prefix_entries(unresolved_sets, config, store), config, store
    )
    if _exceeds_pair_budget(candidates):
        components = verify_and_merge(candidates.filter("outside"))
        relabeled = linking.assign_components(
            candidates.select("passage", "node", "size", "remaining"), components
        )
        candidates = _apply_positional_filter(store(relabeled), config, store)
        if _exceeds_pair_budget(candidates):
            nodes = aggregate_by(
                candidates, ["node", "size"], remaining="max(remaining)"
            )
            entries = linking.explode_size_scales(nodes, min_percent).join(
                hub_pairs.select("bucket", "node"), "node"
            )
            return linking.merge_similar_components(
                entries, sets, components, min_percent, store
            )
    pairs = (
        candidates.filter("outside").alias("l").join(candidates.alias("r"), "passage")
    )
    can_match = linking.meets_jaccard_threshold(
        "least(l.remaining, r.remaining)", "l.size + r.size", min_percent
    )
    is_canonical = "(NOT r.outside OR l.component < r.component)"
    return verify_and_merge(
        project(
            pairs.filter(f"{is_canonical} AND {can_match}"),
            node="l.node",
            other="r.node",
        )
    )


def _exceeds_pair_budget(candidates: DataFrame) -> bool:
    """Check whether joining on passage would produce too many pairs per entry, overall or in one large passage."""
    passages = aggregate_by(
        candidates,
        ["passage"],
        entries="count(*)",
        pairs="count(*) * double(count_if(outside))",
    )
    has_skewed_passage = (
        f"bool_or(pairs > greatest({_FEW_OUTSIDE} * entries, {linking.TILE_NODES**2}))"
    )
    return bool(
        aggregate_by(
            passages,
            [],
            crowded=f"sum(pairs) > {_FEW_OUTSIDE} * sum(entries) OR {has_skewed_passage}",
        ).first()[0]
    )


def _compute_prefix_entries(
    sets: DataFrame, config: MinHashConfig, store: Store
) -> DataFrame:
    """Return each set's rarest shingles for prefix filtering (Xiao et al., 2008).

    Every similar set in another component contains at least one of them. With shingles ordered rarest first,
    the overlap of two sets is bounded by the number `remaining` in either from their first common shingle on.
    Boilerplate shared by many texts sorts last, where too few shingles remain to produce a pair. Shingles that
    occur in exactly the same sets are grouped into one `passage`.
    """
    entries = project(
        sets, "node", "component", size="size(shingles)", shingle="explode(shingles)"
    )
    shingle_stats = aggregate_by(
        entries,
        ["shingle"],
        holders="count(*)",
        passage="bit_xor(xxhash64(node))",
        bridges="min(component) < max(component)",
    )
    cross_component = entries.join(store(shingle_stats.filter("bridges")), "shingle")
    passages = aggregate_by(
        cross_component,
        ["node", "component", "size", "holders", "passage"],
        shingles="count(*)",
    )
    suffix_length = (
        "sum(shingles) OVER (PARTITION BY node ORDER BY holders DESC, passage DESC)"
    )
    in_prefix = f"100 * remaining >= {config.min_percent}L * size"
    return store(derive_columns(passages, remaining=suffix_length).filter(in_prefix))


def _apply_positional_filter(
    prefixes: DataFrame, config: MinHashConfig, store: Store
) -> DataFrame:
    """Keep entries with enough shingles remaining to match their passage's smallest set.

    `other` is the passage's top-ranked node by remaining / size.
    """
    rank_key = "(remaining / size, node)"
    passage_stats = aggregate_by(
        prefixes,
        ["passage"],
        smallest="min(size)",
        other=f"max_by(node, {rank_key})",
        main=f"max_by(component, {rank_key})",
    )
    can_match = linking.meets_jaccard_threshold(
        "remaining", "size + smallest", config.min_percent
    )
    candidates = prefixes.join(store(passage_stats), "passage").filter(can_match)
    return store(derive_columns(candidates, outside="component != main"))
