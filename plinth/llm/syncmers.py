"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (k consecutive symbols) is a closed syncmer if its smallest s-mer is its first or last. Selection
depends only on the k-mer itself, so a passage produces the same anchors wherever it is copied, and every
shared run of 2k - s - 1 symbols contains at least one. About 2 / (k - s + 1) of all k-mers are selected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.errors import SettingsError
from plinth.functions.sql import Sql, let, lit, struct
from plinth.llm.frames import expand_struct

# Chinese and Japanese are written without spaces, so each character is tokenized as a word.
_CJK_CHAR_PATTERN = r"[\u2E80-\u9FFF]"


@dataclass(frozen=True)
class SyncmerConfig:
    """Anchor selection parameters. `symbol` is the tokenization unit, either "word" or "character"."""

    k: int = 10
    s: int = 2
    symbol: str = "word"

    def __post_init__(self):
        if not 0 < self.s < self.k or self.symbol not in ("word", "character"):
            raise SettingsError(
                "syncmers need 0 < s < k, and words or characters as symbols"
            )

    def anchors(self, text: Sql) -> Sql:
        """Build an expression for the text's closed syncmers in order, as (symbol position, 32-bit hash) structs.

        A text with fewer than k symbols, or with no syncmer, produces a single anchor at position 0. A text that
        is null or has no symbols produces no anchors.
        """
        last_offset = self.k - self.s
        # Together these s-mers cover the whole k-mer.
        covering_smers = ", ".join(
            f"smers[at + {offset}]"
            for offset in (*range(0, last_offset, self.s), last_offset)
        )
        syncmers_expr = let(
            f"transform(chosen, at -> {struct(position='at', hash=f'hash({covering_smers})')})",
            smers=_reduce_sliding_windows("symbols", self.s, "hash"),
            smallest=_reduce_sliding_windows("smers", last_offset + 1, "least"),
            at_edges=_combine_with_offset("smers", last_offset, "least"),
            chosen="filter(sequence(0, size(smallest) - 1), at -> smallest[at] = at_edges[at])",
        )
        fallback_expr = f"array({struct(position='0', hash='hash(symbols)')})"
        return let(
            f"if(size(syncmers) = 0 AND size(symbols) > 0, {fallback_expr}, syncmers)",
            symbols=self._symbols(f"coalesce({text}, '')"),
            syncmers=f"if(size(symbols) < {self.k}, array(), {syncmers_expr})",
        )

    def _symbols(self, text: Sql) -> Sql:
        if self.symbol == "character":
            return f"array_remove(split({text}, ''), '')"
        return f"array_remove(split(regexp_replace({text}, {lit(_CJK_CHAR_PATTERN)}, ' $0 '), {lit(r'\s')}), '')"


def fingerprint_documents(
    docs: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Add an `anchors` column and its JSON serialization, `fingerprint`.

    Both depend only on the full text, so duplicate rows get identical values, and null or empty texts get empty
    ones. If several s-mers tie for smallest, the k-mer is selected when any of them is first or last.
    Empty input produces empty output.
    """
    result_expr = let(
        struct(anchors="found", fingerprint=anchors_to_json("found")),
        found=config.anchors("text"),
    )
    return expand_struct(docs, F.expr(result_expr))


def anchors_to_json(anchors: Sql) -> Sql:
    """Serialize anchors as a JSON object that maps position to hash."""
    return f"to_json(map_from_entries({anchors}))"


def jaccard_similarity(left: Sql, right: Sql) -> Sql:
    """Compute the Jaccard similarity (0 to 1) of two texts' anchor hashes. Two texts without anchors score 1."""
    intersection_size, union_size = (
        f"size({set_fn}({left}.hash, {right}.hash))"
        for set_fn in ("array_intersect", "array_union")
    )
    return f"coalesce(try_divide({intersection_size}, {union_size}), 1D)"


def matching_positions(left: Sql, right: Sql) -> Sql:
    """Return the (left, right) positions of anchors shared by two texts, in ascending order, one pair per hash.

    A copied passage appears as pairs with a constant offset. A repeated anchor is matched using its
    last position on the left and its first position on the right.
    """
    tagged_anchors = (
        f"transform({anchors}, anchor -> {struct(hash='anchor.hash', side=lit(side), position='anchor.position')})"
        for side, anchors in enumerate((left, right))
    )
    match_condition = "get(merged, at + 1).hash = anchor.hash AND get(merged, at + 1).side > anchor.side"
    pair_struct = struct(left="anchor.position", right="merged[at + 1].position")
    pairs_expr = f"array_compact(transform(merged, (anchor, at) -> if({match_condition}, {pair_struct}, NULL)))"
    return let(
        f"sort_array({pairs_expr})",
        merged=f"sort_array(concat({', '.join(tagged_anchors)}))",
    )


def _reduce_sliding_windows(values: Sql, window_size: int, combine_fn: str) -> Sql:
    """Reduce each sliding window of `window_size` elements with `combine_fn`, doubling the covered width per pass."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = let(
            _combine_with_offset(f"runs_of_{width}", step, combine_fn),
            **{f"runs_of_{width}": values},
        )
        width += step
    return values


def _combine_with_offset(values: Sql, offset: int, combine_fn: str) -> Sql:
    """Combine each element with the one `offset` positions later. The result is `offset` elements shorter."""
    left, right = (
        f"slice({values}, {start}, size({values}) - {offset})"
        for start in (1, 1 + offset)
    )
    return f"zip_with({left}, {right}, (early, late) -> {combine_fn}(early, late))"
