from collections import Counter

from plinth.llm.sharding import (
    ADDRESS_BITS,
    ShardDirectory,
    _hash_address,
    find_documents,
    write_shards,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    sort_rows,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import explain_plan


def reference_extendible_hashing(
    rows: list[tuple[int, int]], max_bytes: int
) -> dict[int, tuple[int, int]]:
    """Apply textbook extendible hashing to (address, bytes) rows and return each address's local depth and prefix."""
    buckets = {(0, 0): []}

    def insert(row):
        key = next(
            key for key in buckets if row[0] >> (ADDRESS_BITS - key[0]) == key[1]
        )
        buckets[key].append(row)
        if (
            sum(size for _, size in buckets[key]) > max_bytes
            and len(dict(buckets[key])) > 1
        ):
            entries = buckets.pop(key)
            buckets.update({(key[0] + 1, 2 * key[1] + bit): [] for bit in (0, 1)})
            for entry in entries:
                insert(entry)

    for row in rows:
        insert(row)
    return {address: key for key, entries in buckets.items() for address, _ in entries}


def test_shard_assignment_matches_sequential_extendible_hashing(spark, any_table_size):
    docs = documents(
        spark, [(n, "é" * (450 if n % 40 == 0 else n % 23)) for n in range(400)]
    )
    assigned_df = ShardDirectory.fit(docs, 1_000).assign(docs)
    rows = assigned_df.selectExpr(
        "*", f"{_hash_address('doc_id')} AS address", "octet_length(text) AS size"
    ).collect()
    expected = reference_extendible_hashing(
        [(row.address, row.size) for row in rows], 1_000
    )
    assert len(rows) == 400 and len({row.local_depth for row in rows}) > 2
    assert {row.address: (row.local_depth, row.hash_prefix) for row in rows} == expected
    shard_sizes = sum((Counter({row.shard: row.size}) for row in rows), Counter())
    assert all(
        row.shard_bytes == shard_sizes[row.shard] <= 1_000 and not row.oversized
        for row in rows
    )
    assert "Python" not in explain_plan(assigned_df)


def test_hot_key_is_split_across_shards_and_found_by_lookup(spark, tmp_path):
    rows = [(7 if n % 3 == 0 else 100 + n, f"text {n:03} " * 10) for n in range(90)]
    sharded_df = write_shards(documents(spark, rows), str(tmp_path), 1_000)
    assert sharded_df.selectExpr("max(shard_bytes) <= 1000").first()[0]
    assert len(sharded_df.inputFiles()) == sharded_df.select("shard").distinct().count()
    assert find_documents(spark, str(tmp_path), 7).count() == 30
    lookup_df = find_documents(spark, str(tmp_path), 101)
    assert [row.text for row in lookup_df.collect()] == [rows[1][1]] and len(
        lookup_df.inputFiles()
    ) == 1


def test_edge_case_rows_round_trip_and_only_unsplittable_shards_exceed_limit(
    spark, tmp_path
):
    sharded_df = write_shards(
        with_clashing_columns(documents(spark, edge_case_rows())),
        str(tmp_path / "odd"),
        5_000,
    )
    assert sort_rows(sharded_df.select("doc_id", "text").collect()) == sort_rows(
        edge_case_rows()
    )
    assert sharded_df.filter("oversized OR shard_bytes > 5000").select(
        "doc_id", "oversized"
    ).collect() == [(905, True)]
    assert_columns_preserved(sharded_df)
    assert find_documents(spark, str(tmp_path / "odd"), None).count() == 2
    assert write_shards(documents(spark, []), str(tmp_path / "empty")).count() == 0
    assert find_documents(spark, str(tmp_path / "empty"), 1) is None
