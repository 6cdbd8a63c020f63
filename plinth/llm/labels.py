"""Deterministic split of labelled documents into training and holdout sets."""

from pyspark.sql import DataFrame

from plinth.functions.sql import ident, project, aggregate_by

# Hold out 20% of ids. Null ids are not held out, but are treated as unlabelled.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (doc_id, label) row per training id, dropping nulls, non-binary labels and ids with conflicting labels."""
    valid_labels = project(labels, "doc_id", label=ident(label_col)).filter(
        f"doc_id IS NOT NULL AND NOT {IS_HELD_OUT} AND label IN (0, 1)"
    )
    labels_by_doc = aggregate_by(
        valid_labels,
        ["doc_id"],
        label="int(min(label))",
        unanimous="min(label) = max(label)",
    )
    return labels_by_doc.filter("unanimous").drop("unanimous")
