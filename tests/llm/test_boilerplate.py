import random
from collections import defaultdict
from pathlib import Path

from plinth.llm import boilerplate, queries
from plinth.llm.boilerplate import drop_boilerplate, extract_host
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, explain_plan, collect_rows, run_in_duckdb


def test_removes_line_only_when_site_frequency_exceeds_max_ratio(spark, any_table_size):
    small_site_rows = [
        (n, f"menu\nstory {n}\n\n  menu \r" if n < 3 else f"story {n}", "small")
        for n in range(5)
    ]
    large_site_rows = [
        (10 + n, f"menu\nstory {n}" if n < 3 else f"story {n}", "large")
        for n in range(6)
    ]
    null_site_rows = [(20 + n, f"story {n}\nfooter", None) for n in range(3)] + [
        (23, "footer", None)
    ]
    result = drop_boilerplate(
        documents(spark, small_site_rows + large_site_rows + null_site_rows),
        max_ratio=0.5,
    )
    cleaned = {
        doc_id: rest
        for doc_id, *rest in collect_rows(
            result, "doc_id", "text", "n_lines", "n_lines_removed"
        )
    }
    assert cleaned[0] == ["story 0\n", 4, 2]
    assert cleaned[10] == ["menu\nstory 0", 2, 0]
    assert cleaned[20] == ["story 0", 2, 1]
    assert cleaned[23] == ["", 1, 1]


def test_duplicate_pages_and_lines_repeated_within_a_page_count_once(spark):
    rows = [(n, "a popular story", "site") for n in range(30)] + [
        (30, "la\nla\nla\nla", "site"),
        (31, "la", "site"),
    ]
    assert collect_rows(drop_boilerplate(documents(spark, rows)), "text") == [
        text for _, text, _ in rows
    ]


def test_groups_pages_by_url_host(spark):
    urls = [
        "http://WWW.Example.org/a",
        "https://example.org/b?x=1",
        "https://example.org:8080/",
        "no url",
    ]
    docs = documents(spark, [(n, f"menu\n{n}", url) for n, url in enumerate(urls)])
    assert collect_rows(drop_boilerplate(docs, extract_host("source")), "text") == [
        "0",
        "1",
        "2",
        "menu\n3",
    ]


def test_handles_pages_with_many_shared_lines(spark):
    shared = "\n".join(f"line {n}" for n in range(20_000))
    docs = documents(spark, [(n, f"{shared}\nown {n}", "site") for n in range(3)])
    assert collect_rows(drop_boilerplate(docs, min_article_chars=10**6), "text") == [
        "own 0",
        "own 1",
        "own 2",
    ]
    assert collect_rows(drop_boilerplate(docs), "text") == [
        f"{shared}\nown 0",
        "own 1",
        "own 2",
    ]


def reference_remove_boilerplate(rows: list[tuple]) -> list[str]:
    docs_by_line = defaultdict(list)
    for doc_id, text, site in rows:
        for line in {None, *text.split("\n")}:
            docs_by_line[site, line].append((doc_id, text))
    page_counts = {
        key: len({text for _, text in docs}) for key, docs in docs_by_line.items()
    }

    def clean_document(doc_id: int, text: str, site: str) -> str:
        lines = text.split("\n")
        lines_to_drop = {
            line
            for line in lines
            if line and page_counts[site, line] > max(2, 0.02 * page_counts[site, None])
        }
        first_occurrences = {
            (len(line), page_counts[site, line], line)
            for line in lines_to_drop
            if min(docs_by_line[site, line])[0] == doc_id
        }
        if len(text) - len(
            "\n".join(line for line in lines if line not in lines_to_drop)
        ) >= max(500, len(text) / 2):
            lines_to_drop -= {
                line
                for _, count, line in first_occurrences
                if count <= 2 * max(first_occurrences)[1]
            }
        return "\n".join(line for line in lines if line not in lines_to_drop)

    return [clean_document(*row) for row in rows]


def test_matches_reference_implementation_on_random_sites(spark):
    rng = random.Random(1)
    lines = ["", *(generate_text(1 + n % 70, n) for n in range(3_000))]
    texts = [
        "\n".join(
            lines[int(3_000 ** rng.random()) - 1] for _ in range(rng.randint(1, 9))
        )
        for _ in range(500)
    ]
    rows = [
        (n, rng.choice(texts), rng.choice(["large", "large", "large", "small", None]))
        for n in range(700)
    ]
    assert collect_rows(
        drop_boilerplate(documents(spark, rows)), "text"
    ) == reference_remove_boilerplate(rows)


def test_preserves_edge_case_rows(spark):
    result = drop_boilerplate(with_clashing_columns(documents(spark, edge_case_rows())))
    assert sort_rows(result.select("doc_id", "text").collect()) == sort_rows(
        edge_case_rows()
    )
    assert result.filter("text IS NULL").select(
        "n_lines", "n_lines_removed"
    ).distinct().collect() == [(0, 0)]
    assert_columns_preserved(result)
    assert drop_boilerplate(documents(spark, [])).count() == 0


def test_line_dedup_matches_reference_sql_without_text_shuffle_or_python_udfs(
    spark, data
):
    result = queries.line_dedup(spark, data / "sf0.01")
    reference_sql = Path(boilerplate.__file__).with_name("line_dedup.sql").read_text()
    assert_same_rows(result, run_in_duckdb(reference_sql, data / "sf0.01"))
    assert not any(
        node in explain_plan(result) for node in ("Python", "Arrow", "hashpartitioning")
    )
