"""Group spelling variants in a corpus under their most frequent form.

Words of each length are indexed in a k-d tree over their letter counts. Spark builds the top of each tree
level by level until a cell fits in one task. Each word is also replicated as a query to the cells reachable by
adding one letter and removing one, in the trees for its own length and the next. Each task builds the rest of
its cell's tree, runs the queries against it, and returns neighbor counts instead of pairs.

`residents` are the words indexed in a cell, and `seekers` are the query words routed to it, residents included.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from plinth.errors import SettingsError
from plinth.functions.sql import (
    Sql,
    array,
    derive_columns,
    lit,
    project,
    struct,
    aggregate_by,
    explode_rows,
)
from plinth.llm.frames import READABLE_TEXT, Store, materialize, working_tables
from plinth.llm.letter_tree import NUM_AXES, LetterTree, to_code_points
from plinth.sources.scratch import materialize_for_join

LETTERS = r"A-Za-zÀ-ÿ"

# The smaller side of a split must hold at least 1 / _BALANCE_FACTOR of the cell's words, to keep the trees shallow.
_BALANCE_FACTOR = 16

_CELL_KEY = ["length", "cell"]

# A word's home cell is the one it is routed to without adding or removing a letter.
_IS_HOME_CELL = "gained IS NULL AND lost IS NULL"

_AXIS_COUNT_EXPR = "size(letters) - size(array_remove(letters, axis))"


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds that control which words are grouped and when one is a variant of another."""

    min_length: int = 6
    min_occurrences: int = 5
    # Minimum ratio of a canonical form's frequency to its variant's frequency.
    dominance: int = 5
    # Approximate number of indexed words, and of query words, per task.
    cell_words: int = 2**16

    def __post_init__(self):
        if self.min_length < 1 or self.dominance < 2 or self.cell_words < 1:
            raise SettingsError(
                "grouping variants needs min_length >= 1, dominance >= 2 and cell_words >= 1"
            )


def extract_words(
    docs: DataFrame, min_length: int = VariantConfig.min_length, letters: str = LETTERS
) -> DataFrame:
    """Return (doc_id, word) for every maximal run of at least `min_length` `letters`, with A-Z lowercased.

    Long texts are not truncated. Null and empty texts produce no words, and duplicate rows produce duplicate words.
    """
    pattern = lit(f"[{letters}]{{{min_length},}}")
    matches_df = project(
        docs,
        "doc_id",
        run=f"explode(regexp_extract_all({READABLE_TEXT}, {pattern}, 0))",
    )
    return project(matches_df, "doc_id", word=_lower_ascii("run"))


def group_variants(
    occurrences: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Map words to their canonical forms, given one row per `word` occurrence (e.g. from `extract_words`).

    Returns (word, form, root, n, n_near, form_n) for each word that meets the length and frequency thresholds.
    `n` is its occurrence count, and `n_near` is the number of qualifying words at edit distance 1 (one inserted,
    deleted or substituted code point). The most frequent neighbor, with ties broken by code-point order, is its
    `form` if it meets the `dominance` ratio; otherwise `form` and `form_n` are null. `root` is the last word in
    the chain of forms. Null words and all other columns are ignored, and empty input produces empty output.
    """
    word_counts = aggregate_by(
        project(occurrences, word="make_valid_utf8(word)"), ["word"], n="count(*)"
    )
    # Combine the length and count checks in one predicate so length is evaluated per word, not per occurrence.
    words = word_counts.filter(
        f"if(n >= {config.min_occurrences}, length(word), 0) >= {config.min_length}"
    )
    with working_tables(occurrences.sparkSession) as store:
        words = store(words)
        assignments, cells = _build_partition_trees(words, config.cell_words, store)
        partial_stats = _search_cells(assignments, cells, config.cell_words)
        neighbor_stats = aggregate_by(
            partial_stats,
            ["word"],
            n_near="sum(n_near)",
            best="min(struct(-other_n AS rarity, other))",
        )
        forms_df = project(
            words.join(neighbor_stats, "word", "left"),
            "word",
            form=f"if(-best.rarity >= {config.dominance} * n, best.other, NULL)",
            root="coalesce(form, word)",
            n="n",
            n_near="coalesce(n_near, 0)",
            form_n="if(form IS NULL, NULL, -best.rarity)",
        )
        return materialize(_resolve_roots(store(forms_df), store))


def _lower_ascii(word: Sql) -> Sql:
    """Lowercase A-Z only. `translate` is slow, so it is used only for non-ASCII words that contain A-Z."""
    uppercase = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    translate_expr = f"if({word} RLIKE '[A-Z]', translate({word}, {lit(uppercase)}, {lit(uppercase.lower())}), {word})"
    return f"if(length({word}) = octet_length({word}), lower({word}), {translate_expr})"


def _build_partition_trees(
    words: DataFrame, cell_words: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each word's assignments to all reachable cells, and each cell's `residents` and `seekers` counts.

    `gained` and `lost` are the axes on which a letter was added or removed to reach the cell. No removal is
    allowed in the tree for the next length, so `lost` is initialized there to the sentinel -1.
    """
    letters_df = derive_columns(
        words,
        letters=f"transform(split(word, ''), letter -> ascii(letter) % {NUM_AXES})",
    )
    root_assignments = [
        {
            "length": f"size(letters) + {length_offset}",
            "cell": "0L",
            "gained": "int(NULL)",
            "lost": lost,
        }
        for length_offset, lost in enumerate(("int(NULL)", "-1"))
    ]
    assignments = store(explode_rows(letters_df, letters_df.columns, root_assignments))
    while True:
        cells = aggregate_by(
            assignments,
            _CELL_KEY,
            residents=f"count_if({_IS_HOME_CELL})",
            seekers="count(*)",
        )
        cells = materialize_for_join(cells.filter("residents > 0"))
        oversized_cells = cells.filter(f"residents > {cell_words}")
        if (
            oversized_cells.isEmpty()
            or (
                splits := materialize_for_join(
                    _find_best_splits(assignments, oversized_cells)
                )
            ).isEmpty()
        ):
            return assignments, cells
        assignments = store(_apply_splits(assignments, splits))


def _find_best_splits(assignments: DataFrame, cells: DataFrame) -> DataFrame:
    """Find the `axis` and threshold `at` that split each cell most evenly. A cell of anagrams cannot be split."""
    word_axes = derive_columns(
        assignments.filter(_IS_HOME_CELL).join(cells, _CELL_KEY),
        axis="explode(array_distinct(letters))",
    )
    exceeded_thresholds = derive_columns(
        word_axes, at=f"explode(sequence(0, {_AXIS_COUNT_EXPR} - 1))"
    )
    candidate_splits = aggregate_by(
        exceeded_thresholds,
        [*_CELL_KEY, "residents", "axis", "at"],
        smaller="least(count(*), residents - count(*))",
    )
    balanced_splits = candidate_splits.filter(
        f"smaller * {_BALANCE_FACTOR} >= residents"
    )
    return aggregate_by(
        balanced_splits, _CELL_KEY, best="max(struct(smaller, axis, at))"
    ).select(*_CELL_KEY, "best.axis", "best.at")


def _apply_splits(assignments: DataFrame, splits: DataFrame) -> DataFrame:
    """Route each word to its child cell, and replicate it to the sibling if one letter change crosses the split.

    For two words of equal length in different cells, only the one below the split that separates them is
    replicated. A word therefore loses a letter only after gaining one, and each pair is compared once.
    """
    joined_df = derive_columns(
        assignments.join(splits, _CELL_KEY, "left"),
        excess=f"{_AXIS_COUNT_EXPR} + int(axis <=> gained) - int(axis <=> lost) - at",
    )

    def build_child_struct(
        is_upper: Sql, gained: Sql = "gained", lost: Sql = "lost"
    ) -> Sql:
        return struct(
            cell=f"if(axis IS NULL, cell, xxhash64(cell, {is_upper}))",
            gained=gained,
            lost=lost,
        )

    upper_replica = f"if(excess = 0 AND gained IS NULL, {build_child_struct('true', gained='axis')}, NULL)"
    lower_replica = f"if(excess = 1 AND lost IS NULL AND gained != axis, {build_child_struct('false', lost='axis')}, NULL)"
    children_expr = f"inline(array_compact({array([build_child_struct('excess > 0'), upper_replica, lower_replica])}))"
    return joined_df.selectExpr("word", "n", "letters", "length", children_expr)


def _search_cells(
    assignments: DataFrame, cells: DataFrame, cell_words: int
) -> DataFrame:
    """Compute partial neighbor statistics within each cell.

    Query words are hashed into shards, and the indexed words of unsplittable cells into blocks. Every shard is
    cogrouped with every block of its cell.
    """
    bucket_counts = project(
        cells,
        *_CELL_KEY,
        blocks=f"ceil(residents / {cell_words})",
        shards=f"ceil(seekers / {cell_words})",
    )
    words = derive_columns(
        assignments.join(bucket_counts, _CELL_KEY), at_home=_IS_HOME_CELL
    )

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        # Alias the columns so the two sides have distinct attributes, which Spark requires for a self-cogroup.
        aliases = {name: name for name in (*_CELL_KEY, "word", "n", "at_home")}
        salt_exprs = {
            salt_col: f"pmod(xxhash64(word), {salt_col}s)",
            replica_col: f"explode(sequence(0L, {replica_col}s - 1))",
        }
        return project(df, **aliases, **salt_exprs).groupBy(
            *_CELL_KEY, "block", "shard"
        )

    cogrouped = salt_and_group(words, "shard", "block").cogroup(
        salt_and_group(words.filter("at_home"), "block", "shard")
    )
    return cogrouped.applyInArrow(
        _count_neighbors, "word string, n_near bigint, other string, other_n bigint"
    )


def _count_neighbors(seekers: pa.Table, residents: pa.Table) -> pa.Table:
    """Return the neighbor count and most frequent neighbor of each word that has a match in the other table."""
    words = pa.concat_tables(
        [table.select(["word", "n"]) for table in (seekers, residents)]
    )
    frequency_order = pc.sort_indices(
        words, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(frequency_order)
    neighbor_counts = np.zeros(len(words), np.int64)
    best_ranks = np.full(len(words), len(words))
    if seekers.num_rows and residents.num_rows:
        tree = LetterTree(to_code_points(residents["word"]))
        lengths = pc.utf8_length(seekers["word"]).to_numpy()
        is_home_cell = seekers["at_home"].to_numpy()
        for length in np.unique(lengths):
            query_rows = np.flatnonzero(lengths == length)
            for query_indices, match_indices in tree.near(
                to_code_points(seekers["word"].take(query_rows))
            ):
                pairs = np.stack(
                    [query_rows[query_indices], len(seekers) + match_indices]
                )
                # Two words with the same home cell match in both directions, so deduplicate those pairs.
                pairs = pairs[
                    :, ~is_home_cell[pairs[0]] | (ranks[pairs[0]] < ranks[pairs[1]])
                ]
                np.add.at(neighbor_counts, pairs.ravel(), 1)
                np.minimum.at(best_ranks, pairs.ravel(), ranks[pairs[::-1].ravel()])
    matched_rows = np.flatnonzero(neighbor_counts)
    best_neighbors = words.take(frequency_order[best_ranks[matched_rows]])
    return pa.table(
        {
            "word": words["word"].take(matched_rows),
            "n_near": neighbor_counts[matched_rows],
            "other": best_neighbors["word"],
            "other_n": best_neighbors["n"],
        }
    )


def _resolve_roots(words: DataFrame, store: Store) -> DataFrame:
    """Resolve roots by pointer jumping until convergence. Each iteration doubles the chain length covered."""
    while True:
        root_lookup = project(
            words.filter("form IS NOT NULL"), root="word", further="root"
        )
        joined_df = store(words.join(root_lookup, "root", "left"))
        if joined_df.filter("further IS NOT NULL").isEmpty():
            return words
        words = derive_columns(joined_df, root="coalesce(further, root)").select(
            words.columns
        )
