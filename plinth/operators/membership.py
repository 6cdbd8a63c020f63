"""Join a large history table against the keys of a small batch without shuffling the full history.

The batch's keys are inserted into a split-block Bloom filter (Putze, Sanders and Singler, 2007): each key
hashes to one block and sets one bit in each of its words. The blocks form a table of bounded size, built by
an aggregation and applied by a broadcast join, so the history is filtered in its scan stage. The filter has
no false negatives, and an exact join removes the few false positives.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.sql import derive_columns, ident, project, aggregate_by
from plinth.sources.scratch import stash

# Maximum size of a filter's bit array, in bytes. Configurable per session.
FILTER_MAX_BYTES_CONF = "spark.plinth.keyFilter.maxBytes"
DEFAULT_FILTER_MAX_BYTES = 64 * 2**20

# The false positive rate is about 1 in 50,000 at BITS_PER_KEY and 1 in 7 at MIN_BITS_PER_KEY.
BITS_PER_KEY = 32
MIN_BITS_PER_KEY = 6

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK

# Column name of each word in a block -> mask for the bit that a key sets in that word.
_MASKS = {
    f"filter_word_{n}": f"shiftleft(1L, int(shiftright(filter_bits, {6 * n}) & 63))"
    for n in range(_WORDS_PER_BLOCK)
}


@dataclass(frozen=True)
class KeyBloomFilter:
    """Bloom filter on a DataFrame's keys, which separates possible matches from definite non-matches."""

    key_types: list[tuple[str, str]]
    n_blocks: int
    blocks: DataFrame | None
    """None if there are too many keys for a useful filter within the size limit. Every row then passes."""

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Build a filter from the keys of `df`. Scans them twice: to size the filter and to populate it."""
        keys_df = project(df, *keys)
        n_keys = keys_df.count()
        max_bytes = int(
            df.sparkSession.conf.get(
                FILTER_MAX_BYTES_CONF, str(DEFAULT_FILTER_MAX_BYTES)
            )
        )
        n_blocks = max(
            min(
                math.ceil(n_keys * BITS_PER_KEY / _BLOCK_BITS),
                8 * max_bytes // _BLOCK_BITS,
            ),
            1,
        )
        if n_blocks * _BLOCK_BITS < n_keys * MIN_BITS_PER_KEY:
            return cls(keys_df.dtypes, n_blocks, None)
        word_aggs = {word: f"bit_or({mask})" for word, mask in _MASKS.items()}
        blocks = aggregate_by(
            _with_filter_hashes(keys_df, keys, n_blocks), ["filter_block"], **word_aggs
        )
        return cls(
            keys_df.dtypes,
            n_blocks,
            stash(blocks.withColumnRenamed("filter_block", "filter_number")),
        )

    def passing(self, df: DataFrame) -> DataFrame:
        return self._sifted(df, "left_semi") if self._can_judge(df) else df

    def failing(self, df: DataFrame) -> DataFrame:
        return self._sifted(df, "left_anti") if self._can_judge(df) else df.limit(0)

    def _can_judge(self, df: DataFrame) -> bool:
        """Check that the filter was built and the key types match, as equal values of different types hash differently."""
        return self.blocks is not None and set(self.key_types) <= set(df.dtypes)

    def _sifted(self, df: DataFrame, how: str) -> DataFrame:
        conditions = [
            "filter_block = filter_number",
            *(f"({word} & {mask}) != 0" for word, mask in _MASKS.items()),
        ]
        hashed_df = _with_filter_hashes(
            df, [name for name, _ in self.key_types], self.n_blocks
        )
        return project(
            hashed_df.join(
                F.broadcast(self.blocks), F.expr(" AND ".join(conditions)), how
            ),
            *df.columns,
        )


def anti_join_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `history`. Null keys never match.

    The batch is computed once. Only history keys that pass its Bloom filter are shuffled, and hot keys are
    deduplicated before the shuffle. The keys are deduplicated as a single struct so that the join gets its
    own shuffles, which adaptive query execution needs in order to split a skewed key in the batch.
    """
    batch = stash(batch)
    candidate_keys = KeyBloomFilter.of(batch, keys).passing(project(history, *keys))
    distinct_keys = project(
        candidate_keys, key=f"struct({', '.join(map(ident, keys))})"
    ).distinct()
    return project(
        batch.join(distinct_keys.selectExpr("key.*"), list(keys), "left_anti"),
        *batch.columns,
    )


def semi_join_history(
    history: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the history rows whose key is in the materialized `lookup_df`. Few non-matching rows are shuffled."""
    candidates_df = KeyBloomFilter.of(lookup_df, keys).passing(history)
    return project(
        candidates_df.join(project(lookup_df, *keys), list(keys), "left_semi"),
        *history.columns,
    )


def upsert(history: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the materialized `changes` into `history` by key. Most unchanged rows are not shuffled."""
    bloom_filter = KeyBloomFilter.of(changes, keys)
    false_positives = bloom_filter.passing(history).join(
        project(changes, *keys), list(keys), "left_anti"
    )
    return (
        bloom_filter.failing(history).unionByName(false_positives).unionByName(changes)
    )


def _with_filter_hashes(df: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
    key_hash = f"xxhash64({', '.join(map(ident, keys))})"
    return derive_columns(
        df,
        hash_=key_hash,
        filter_block=f"pmod(hash_, {n_blocks})",
        filter_bits="xxhash64(hash_)",
    )
