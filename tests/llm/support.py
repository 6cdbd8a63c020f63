"""Helpers for building small test corpora. All text in these tests is synthetic."""

import os
import random
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from plinth.llm.tokens import DEFAULT_TOKENIZER
from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "working_0",
    "WORKING_1",
    "document",
    "line",
    "bytes",
    "start",
    "size",
    "at",
    "site",
    "slot",
    "a.b",
)

# Operator output columns and further intermediate columns, for tests that do not require them to be preserved.
OUTPUT_NAMES = """
    score leaks contaminated shard fingerprint n_lines n_shingles component_id kept item_id rank word form root n
    id node digest length terms run letters cell
""".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate synthetic words with a Zipf-like distribution: a few are frequent and most are rare."""
    rng = random.Random(seed)
    word_ids = (int(50_000 ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("ba ce di fo gu ha ke li mo nu".split()[int(digit)] for digit in str(n))
        for n in word_ids
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and long texts; null, negative, huge and reused ids; a duplicate row."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t "),
        (904, "Größe naïve 東京は晴れ 🙂 x\x00y"),
        (905, generate_text(30_000, 905)),
        (906, "x" * 3_000),
        (None, generate_text(70, 907)),
        (None, None),
        (-5, generate_text(70, 908)),
        (2**62 + 1, generate_text(70, 909)),
        (910, generate_text(70, 910)),
        (910, generate_text(70, 911)),
        (912, generate_text(70, 912)),
        (912, generate_text(70, 912)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return create_df(spark, DOCUMENT_SCHEMA, records).repartition(partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    names = [
        name for name in (*CLASHING_COLUMNS, *OUTPUT_NAMES) if name not in docs.columns
    ]
    return docs.selectExpr("*", *(f"'own' AS `{name}`" for name in names))


def assert_columns_preserved(result: DataFrame) -> None:
    assert result.selectExpr(
        *(f"`{name}`" for name in CLASHING_COLUMNS)
    ).distinct().collect() == [("own",) * len(CLASHING_COLUMNS)]


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["new"], [words[index], "more"]])
    return " ".join(words)


def generate_templated_pages(count: int, slots: int = 40) -> list[tuple[int, str]]:
    """Generate product-style pages from one 200-word template, filling each slot with one of two words."""
    rng, step = random.Random(slots), 200 // slots
    template = [f"word{n}" for n in range(200)]
    pages = (
        [word + rng.choice("ab") * (n % step == 0) for n, word in enumerate(template)]
        for _ in range(count)
    )
    return list(enumerate(map(" ".join, pages)))


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    return components


def shingle_sets(rows: list[tuple], width: int) -> list[frozenset[bytes]]:
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    start_ranges = [
        range(max(len(words) - width + 1, bool(words))) for words in tokenized_docs
    ]
    return [
        frozenset(b" ".join(words[start : start + width]) for start in starts)
        for words, starts in zip(tokenized_docs, start_ranges)
    ]


def brute_force_components(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id) per row, using all-pairs Jaccard similarity of the shingle sets."""
    sets = shingle_sets(rows, width)
    pairs = combinations([n for n, shingles in enumerate(sets) if shingles], 2)
    sizes = list(map(len, sets))
    edges = [
        (a, b)
        for a, b in pairs
        if (100 + threshold_pct) * len(sets[a] & sets[b])
        >= threshold_pct * (sizes[a] + sizes[b])
    ]
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in find_connected_components(len(rows), edges)
    ]
    return sort_rows(
        (row[0], size, component_id)
        for row, size, component_id in zip(rows, sizes, component_ids)
    )


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def tokenize_texts(
    texts: Iterable[str | None], eos_id: int, name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
