import math
import random
import zlib
from collections import defaultdict

import numpy as np

from plinth.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    tokenize_texts,
    with_clashing_columns,
)


def sequences_of(pieces: list, capacity: int) -> dict[int, bytes]:
    """Return each sequence's token ID bytes, asserting that its pieces are contiguous and fit within `capacity`."""
    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            4 * piece.offset == len(sequences[piece.sequence_id])
            and piece.offset + piece.length <= capacity
        )
        sequences[piece.sequence_id] += piece.ids
    return sequences


def test_best_fit_selects_fullest_bin_with_room():
    lengths = random.Random(1).choices(range(1, 51), k=500)
    bin_loads = defaultdict(int)
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, 50)):
        assert (
            offset
            == max(
                (load for load in bin_loads.values() if load + length <= 50), default=0
            )
            == bin_loads[bin_id]
        )
        bin_loads[bin_id] += length


def test_splits_only_long_documents_and_packs_each_token_once(spark):
    rows = [*edge_case_rows(), (1, " a" * 2_047), (2, " a" * 2_048), (3, " a" * 4_095)]
    packed_df = pack_documents(with_clashing_columns(documents(spark, rows)), end_id=0)
    expected = []
    for (doc_id, _), token_ids in zip(
        rows, tokenize_texts((text for _, text in rows), 0)
    ):
        boundaries = [0, *reversed(range(len(token_ids), 0, -2_048))]
        for piece_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            token_bytes = np.array(token_ids[start:stop], "<u4").tobytes()
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    zlib.crc32(token_bytes),
                    token_bytes,
                )
            )
    pieces = packed_df.collect()
    assert sort_rows(piece[:6] for piece in pieces) == sort_rows(expected)
    assert dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    ) == sequences_of(pieces, 2_048)


def test_underfull_bins_are_merged_hierarchically(spark):
    docs = documents(spark, [(n, generate_text(1 + n % 3, n)) for n in range(400)])
    pieces = pack_documents(
        docs, 0, packing=PackingConfig(capacity=1_000, group_items=12, fan_in=3)
    ).collect()
    assert len(pieces) == 400
    assert (
        len(sequences_of(pieces, 1_000))
        <= math.ceil(sum(piece.length for piece in pieces) / 1_000) + 1
    )


def test_no_mergeable_sequences_remain_when_groups_leave_many_underfull_bins(spark):
    lengths = random.Random(2).choices(
        [*range(1, 9), *range(22, 28), *range(55, 70)], k=600
    )
    docs = documents(spark, [(n, " a" * size) for n, size in enumerate(lengths)])
    config = PackingConfig(100, 0, 4, 4)
    pieces = pack_documents(docs, 0, packing=config).collect()
    sequence_lengths = sorted(
        len(token_bytes) // 4 for token_bytes in sequences_of(pieces, 100).values()
    )
    assert len(pieces) == 600 and sequence_lengths[0] + sequence_lengths[1] > 100


def test_unmergeable_bins_are_preserved(spark):
    docs = documents(spark, [(n, " a" * 10) for n in range(100)])
    pieces = pack_documents(
        docs, 0, packing=PackingConfig(capacity=20, group_items=20, fan_in=4)
    ).collect()
    assert len(sequences_of(pieces, 20)) == 100


def test_empty_corpus_produces_no_pieces(spark):
    assert pack_documents(documents(spark, []), 0).count() == 0
