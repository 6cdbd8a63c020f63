import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from plinth.llm import decontamination
from plinth.llm.latent import split_passages, tokenize_words
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    generate_text,
    tokenize_texts,
    with_clashing_columns,
)
from tests.support import arrow_table


def write_inputs(folder, rows, benchmark_items) -> str:
    tables = {
        "documents": arrow_table(
            DOCUMENT_SCHEMA, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        ),
        "labels": arrow_table(
            "doc_id bigint, quality int, toxic int", [(None, None, None)]
        ),
        "benchmark": arrow_table(
            "item_id bigint, text string", enumerate(benchmark_items)
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    story = generate_text(200, 1)
    benchmark_item = generate_text(30, 2)
    # The insult is synthetic test data.
    texts = [
        f"{story}. You are an idiot.",
        story,
        f"{story} again",
        f"{generate_text(99, 3)} {benchmark_item}",
    ]
    texts += [f"site menu\n{generate_text(50, seed)}" for seed in (4, 5, 6)]
    folder = write_inputs(
        tmp_path, edge_case_rows() + list(enumerate(texts)), [benchmark_item]
    )

    docs = with_clashing_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    input_dtypes, ids_per_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == input_dtypes
        ids_per_stage.append(
            sorted(
                row.doc_id for row in docs.filter("doc_id BETWEEN 0 AND 3").collect()
            )
        )
    assert ids_per_stage == [[1, 2, 3], [1, 2, 3], [1, 3], [1]]
    assert docs.filter("doc_id = 4").select("text", "n_chars").first() == (
        generate_text(50, 4),
        len(generate_text(50, 4)),
    )
    assert docs.count() == len(set(edge_case_rows())) + 4

    chunks = corpus_pipeline.run(spark, folder).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokenize_texts((row.text for row in docs.collect()), 0))
    )
    assert [
        np.frombuffer(chunk.ids, "<u4").tolist()
        for chunk in chunks
        if chunk.doc_id == 1
    ] == tokenize_texts([story], 0)


def test_packs_one_full_copy_of_near_duplicate_article_and_cleans_up_stage_checkpoints(
    spark, tmp_path
):
    article = "\n".join(generate_text(40, -n) for n in range(1, 11))
    bodies = [generate_text(60, 100 + n) for n in range(100)] + [
        f"{article}\nending {n}" for n in range(3)
    ]
    folder = write_inputs(
        tmp_path, enumerate(f"site menu\n{text}" for text in reversed(bodies)), []
    )
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "scratch"))

    chunks = corpus_pipeline.run(session, folder).orderBy("doc_id", "piece").collect()
    expected = tokenize_texts(
        [bodies[-1], "ending 1", "ending 0", *reversed(bodies[:100])], 0
    )
    assert np.frombuffer(
        b"".join(chunk.ids for chunk in chunks), "<u4"
    ).tolist() == sum(expected, [])
    remaining_schemas = [
        pq.read_schema(file).names for file in (tmp_path / "scratch").rglob("*.parquet")
    ]
    assert remaining_schemas and not any(
        "text" in columns for columns in remaining_schemas
    )


def test_decontamination_includes_document_endings_when_fitting_latent_space(
    spark, tmp_path, monkeypatch
):
    spaces = []
    original_fit_space = decontamination.fit_space
    ending = " ".join(f"ending{n}" for n in range(32))
    monkeypatch.setattr(
        decontamination,
        "fit_space",
        lambda *args: spaces.append(original_fit_space(*args)) or spaces[-1],
    )
    benchmark_item = generate_text(30, 7_000)
    folder = write_inputs(
        tmp_path,
        enumerate(
            [benchmark_item, *(f"{generate_text(128, n)} {ending}" for n in range(200))]
        ),
        [benchmark_item],
    )
    result = corpus_pipeline.remove_benchmark_leaks(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert sorted(row.doc_id for row in result.collect()) == list(range(1, 201))
    assert (
        np.linalg.norm(
            spaces[0].embed(split_passages(tokenize_words(pa.array([ending]))))
        )
        > 0.9
    )


def test_decontamination_bounds_peak_driver_memory(spark, tmp_path):
    # Use enough synthetic words for the latent space to reach its maximum vocabulary size.
    texts = [
        " ".join(f"word{(40 * n + position) % 7000}" for position in range(80))
        for n in range(400)
    ]
    folder = write_inputs(tmp_path, enumerate(texts), texts[100:170])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tracemalloc.start()
    try:
        result = corpus_pipeline.remove_benchmark_leaks(spark, docs, folder)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 56 * 2**20
    assert (
        result.filter("doc_id BETWEEN 100 AND 169").isEmpty()
        and result.filter("doc_id < 90").count() == 90
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [], [])).count() == 0
