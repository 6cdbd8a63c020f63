"""Entry points that run the corpus operators with production settings, given a SparkSession and an input folder.

The folder contains documents.parquet, plus labels.parquet and benchmark.parquet for the queries that need them.
"""

from pyspark.sql import DataFrame, SparkSession

from plinth.functions.sql import project
from plinth.llm.boilerplate import drop_boilerplate
from plinth.llm.decontamination import find_leaks
from plinth.llm.frames import TEXT_BYTE_LENGTH
from plinth.llm.jaccard_join import find_similarity_clusters
from plinth.llm.labels import IS_HELD_OUT, get_training_labels
from plinth.llm.lexical import rank_documents
from plinth.llm.near_duplicates import find_near_duplicate_groups
from plinth.llm.packing import pack_documents
from plinth.llm.quality import describe, fit_quality
from plinth.llm.repeats import remove_repeats
from plinth.llm.sharding import SHARD_COLUMNS, write_shards
from plinth.llm.spelling import group_variants, extract_words
from plinth.llm.token_shards import TokenShards
from plinth.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from plinth.session import apply_job_defaults
from plinth.sources.files import Folder, spread
from plinth.sources.scratch import scratch_folder

# End-of-document token IDs for token shards and packed sequences, respectively.
SHARD_END_ID = 2
SEQUENCE_END_ID = 0

# Dropping good text costs more than keeping some bad text, so the quality threshold is below 0.5.
QUALITY_THRESHOLD = 0.3

# Limit reader memory, since each row is a whole document. By default, Parquet is decoded in batches of 4,096 rows,
# and each column chunk is fetched in a single read, with every reader thread keeping an off-heap copy.
READ_OPTIONS = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.hadoop.vectored.io.enabled": "false",
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `folder`, first applying any READ_OPTIONS not already set on the session."""
    for option, value in READ_OPTIONS.items():
        spark.conf.set(option, spark.conf.get(option, value))
    return apply_job_defaults(spark).read.parquet(
        (Folder(spark, folder) / f"{table_name}.parquet").path
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "documents"), "doc_id")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the grammar-based toxicity model on the training labels, excluding the held-out set."""
    labels = get_training_labels(read_table(spark, folder, "labels"), "toxic")
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document with its source's boilerplate lines removed."""
    return drop_boilerplate(
        read_table(spark, folder, "documents").select("doc_id", "source", "text")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and the clause that contributes most to it."""
    scored_df = score_toxicity(
        read_documents(spark, folder), train_toxicity_model(spark, folder)
    )
    return _select_predictions(
        scored_df, TOXICITY_THRESHOLD, "n_clauses", "worst_clause"
    )


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write token IDs to wavelet matrix shards and read back each document's location, length and checksum."""
    shards = TokenShards.write(
        read_table(spark, folder, "documents"), scratch_folder(spark).path, SHARD_END_ID
    )
    return shards.documents(with_ids=False)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlap with any one item."""
    leaks_df = find_leaks(
        read_documents(spark, folder).select("doc_id", "text"),
        read_table(spark, folder, "benchmark"),
    )
    return project(
        leaks_df,
        "doc_id",
        "contaminated",
        item_ids="leaks.item_id",
        overlap="coalesce(array_max(leaks.overlap), 0D)",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_documents(
        read_documents(spark, folder), SEQUENCE_END_ID, with_ids=False
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    return project(
        remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text")),
        "doc_id",
        n_bytes=TEXT_BYTE_LENGTH,
        n_removed="n_bytes - length(kept_bytes)",
        n_spans="bigint(size(removed_spans))",
        kept_sha256="sha2(kept_bytes, 256)",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on the positive labels and the full corpus."""
    features_df = describe(read_documents(spark, folder))
    positive_labels = get_training_labels(
        read_table(spark, folder, "labels"), "quality"
    ).filter("label = 1")
    return _select_predictions(
        fit_quality(features_df, positive_labels).score(features_df), QUALITY_THRESHOLD
    )


def hash_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to hash shards and read back each document's shard and size."""
    sharded_df = write_shards(
        read_table(spark, folder, "documents"), scratch_folder(spark).path
    )
    return project(sharded_df, "doc_id", *SHARD_COLUMNS, n_bytes=TEXT_BYTE_LENGTH)


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(read_documents(spark, folder))


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by linking pairs whose word trigrams have a Jaccard similarity of at least 0.9."""
    return find_similarity_clusters(read_documents(spark, folder))


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item."""
    return rank_documents(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map corpus words to their likely canonical form, a similar spelling that is far more frequent."""
    return group_variants(extract_words(read_documents(spark, folder)))


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predictions_df = project(
        scored_df,
        "doc_id",
        "score",
        *extra_cols,
        held_out=IS_HELD_OUT,
        predicted=f"int(score >= {threshold}D)",
    )
    return predictions_df.select(
        "doc_id", "held_out", "score", "predicted", *extra_cols
    )
