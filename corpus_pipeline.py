"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input directory. Its result is checkpointed
as Parquet under `spark.checkpoint.dir` and read back, so losing an executor recomputes only part of one stage.
A checkpoint is deleted once the next stage is written. Every stage processes texts without truncation, passes
other columns through, and returns an empty DataFrame for empty input.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.sql import ident
from plinth.llm.boilerplate import drop_boilerplate
from plinth.llm.decontamination import drop_contaminated
from plinth.llm.frames import materialize
from plinth.llm.near_duplicates import drop_near_duplicates
from plinth.llm.packing import assemble_sequences, pack_documents
from plinth.llm.queries import (
    SEQUENCE_END_ID,
    read_documents,
    read_table,
    train_toxicity_model,
)
from plinth.llm.toxicity import drop_toxic
from plinth.session import build_session
from plinth.sources.scratch import temporary_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the grammar model trained on the labels in `sf_dir`.

    Null and empty texts are kept, long texts are scored in full, and duplicate rows get the same result.
    Empty input returns no rows.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute `n_chars`. Rows are kept even if no text remains.

    Null texts stay null, long texts are processed in full, and duplicate rows count as one page.
    Empty input returns no rows.
    """
    cleaned_df = drop_boilerplate(docs, with_counts=False)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *map(ident, docs.columns)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the smallest id in each group.

    Null and empty texts are never grouped, and long texts are compared in full. Empty input returns no rows.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows get the same result.
    Empty input returns no rows.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    A null or empty text becomes a single end token, long texts are split, and duplicate rows are each packed.
    Empty input returns no rows.
    """
    return pack_documents(docs, SEQUENCE_END_ID)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input returns no rows."""
    docs = read_documents(spark, sf_dir)
    input_cleanup = ExitStack()
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    for name, stage in filter_stages:
        with input_cleanup, ExitStack() as output_cleanup:
            docs = materialize(
                stage(spark, docs, sf_dir),
                output_cleanup.enter_context(temporary_folder(spark)) / name,
            )
            input_cleanup = output_cleanup.pop_all()
    with input_cleanup:
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "inputs",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.inputs)).write.parquet(args.output)


if __name__ == "__main__":
    main()
