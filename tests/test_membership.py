import pytest

from plinth.operators.membership import (
    FILTER_MAX_BYTES_CONF,
    KeyBloomFilter,
    upsert,
    anti_join_history,
)
from tests.support import create_df, explain_plan, collect_rows, count_shuffled_rows

JOIN_KEYS = ["city", "id"]


def listings(spark, start: int, stop: int):
    return spark.range(start, stop, 1, 4).selectExpr(
        "id AS n", "'pune' AS city", "concat('p', id) AS id"
    )


def test_anti_join_drops_exact_matches_and_keeps_null_keys(spark, any_table_size):
    rows = [
        (1, "pune", "a"),
        (2, "pune", "A"),
        (3, "kota", "a"),
        (4, "pune", None),
        (5, "kota", "a"),
    ]
    history_df = create_df(
        spark, "city string, id string", [("pune", "a"), ("pune", "a"), ("pune", None)]
    )
    batch_df = create_df(spark, "n int, city string, id string", rows)
    assert collect_rows(anti_join_history(batch_df, history_df, JOIN_KEYS), "n") == [
        2,
        3,
        4,
        5,
    ]
    assert (
        collect_rows(anti_join_history(batch_df, history_df.limit(0), JOIN_KEYS))
        == rows
    )
    assert anti_join_history(batch_df.limit(0), history_df, JOIN_KEYS).isEmpty()


@pytest.mark.parametrize("any_table_size", ["shuffled"], indirect=True)
def test_shuffle_size_stays_nearly_constant_as_history_grows(spark, any_table_size):
    batch_df = listings(spark, -500, 500)
    shuffled_counts = []
    for history_size in (100_000, 1_000_000):
        new_rows_df = anti_join_history(
            batch_df, listings(spark, 0, history_size), JOIN_KEYS
        )
        assert "Python" not in explain_plan(new_rows_df)
        shuffled_counts.append(count_shuffled_rows(new_rows_df))
        assert collect_rows(new_rows_df, "n") == list(range(-500, 0))
    assert (
        500
        <= shuffled_counts[0]
        <= shuffled_counts[1]
        < min(1.1 * shuffled_counts[0], 2_500)
    )


# Each case is a filter size limit in bytes and the maximum false positive rate allowed at that size.
@pytest.mark.parametrize(
    ("limit", "most_strangers"), [(2**20, 0.001), (8_192, 0.2), (4_096, 1)]
)
def test_bloom_filter_respects_size_limit_without_false_negatives(
    spark, limit, most_strangers
):
    session = spark.newSession()
    session.conf.set(FILTER_MAX_BYTES_CONF, str(limit))
    batch_df = listings(session, 0, 10_000)
    history_df = listings(session, 5_000, 110_000)
    bloom_filter = KeyBloomFilter.of(batch_df, JOIN_KEYS)
    assert 64 * bloom_filter.n_blocks <= limit and (bloom_filter.blocks is None) == (
        most_strangers == 1
    )
    assert bloom_filter.failing(batch_df).isEmpty()
    assert (
        5_000
        <= bloom_filter.passing(history_df).count()
        <= 5_000 + most_strangers * 100_000
    )
    assert collect_rows(
        anti_join_history(batch_df, history_df, JOIN_KEYS), "n"
    ) == list(range(5_000))
    assert collect_rows(upsert(history_df, batch_df, JOIN_KEYS), "n") == list(
        range(110_000)
    )


def test_join_keys_of_different_types_match(spark):
    assert collect_rows(
        anti_join_history(
            spark.range(4).selectExpr("int(id) AS id"), spark.range(2), ["id"]
        ),
        "id",
    ) == [2, 3]
