import numpy as np
import pytest

from plinth.llm import quality, queries
from plinth.llm.quality import QualityModel, describe, fit_quality, score_quality
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_rows

# Synthetic word-level corruptions used to generate low-quality text.
WORD_CORRUPTIONS = (
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word} |",
    lambda word: f"{word} {word} {word}",
)


def mixed_corpus(n_good: int, n_bad: int) -> list[tuple]:
    texts = [generate_text(30 + n % 200, n) + "." for n in range(n_good)]
    texts += [
        " ".join(map(WORD_CORRUPTIONS[n % 3], generate_text(30 + n % 200, -n).split()))
        for n in range(n_bad)
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize("good", [500, 850])
def test_estimates_prior_and_detects_low_quality_text_from_positive_labels_only(
    spark, good
):
    docs = documents(spark, mixed_corpus(good, 1_000 - good))
    model = fit_quality(describe(docs), spark.range(0, good, 3).toDF("doc_id"))
    assert model.prior == pytest.approx(good / 1_000, abs=0.03)
    scores = np.array(collect_rows(score_quality(docs, model), "score"))
    assert ((scores >= 0.3) == (np.arange(1_000) < good)).mean() > 0.97


def test_negative_class_risk_stays_non_negative_with_overestimated_prior(spark):
    features_df = describe(documents(spark, mixed_corpus(300, 200)))
    model = fit_quality(features_df, spark.range(0, 300, 10).toDF("doc_id"), prior=0.75)
    logits = (
        np.array(collect_rows(features_df, "features")) @ model.weights[:-1]
        + model.weights[-1]
    )
    negative_class_loss = np.logaddexp(0, logits)
    assert (
        negative_class_loss.mean() - 0.75 * negative_class_loss[:300:10].mean() > -0.01
    )


def test_scores_edge_case_rows_and_assigns_zero_to_texts_without_words(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    positives_df = create_df(
        spark, "doc_id bigint", [(901,), (905,), (912,), (912,), (None,)]
    )
    scored_df = score_quality(docs, fit_quality(describe(docs), positives_df))
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(edge_case_rows())
    assert scored_df.filter("doc_id IN (901, 902, 903) AND score = 0").count() == 3
    assert_columns_preserved(scored_df)
    assert fit_quality(describe(documents(spark, [])), positives_df) == QualityModel()


def test_classifies_held_out_documents_accurately(spark, data):
    labels_df = queries.read_table(spark, data / "sf0.1", "labels")
    predictions_df = (
        queries.quality_scores(spark, data / "sf0.1")
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.98 and positive_rate_by_label[0] < 0.05


@pytest.mark.parametrize("prior", [0.5, 0.9])
def test_fitted_risk_matches_gradient_descent_minimum(spark, prior):
    features_df = describe(documents(spark, mixed_corpus(210, 90)))
    fitted_weights = fit_quality(
        features_df, spark.range(0, 210, 3).toDF("doc_id"), prior
    ).weights
    design_matrix = np.array(
        [[*features, 1] for features in collect_rows(features_df, "features")]
    )
    positives = design_matrix[:210:3]
    ridge = np.append([quality._L2_PENALTY / 70**0.5] * len(quality.FEATURES), 1e-6)

    def compute_risk(weights: np.ndarray) -> np.ndarray:
        """Return the regularised non-negative positive-unlabelled (PU) risk for each column of `weights`."""
        pos_loss, pos_as_neg_loss, all_as_neg_loss = (
            np.logaddexp(0, rows @ weights).mean(0)
            for rows in (-positives, positives, design_matrix)
        )
        return (
            prior * pos_loss
            + np.maximum(all_as_neg_loss - prior * pos_as_neg_loss, 0)
            + ridge @ weights**2 / 2
        )

    weights, momentum, perturbations, min_risk = (
        np.zeros((len(ridge), 1)),
        0,
        1e-6 * np.eye(len(ridge)),
        np.inf,
    )
    for step in range(3_000):
        momentum = (
            0.95 * momentum
            + (compute_risk(weights + perturbations) - compute_risk(weights))[:, None]
            / 1e-6
        )
        weights -= momentum * 0.997**step
        min_risk = min(min_risk, compute_risk(weights).item())
    assert (
        min_risk - 0.01
        < compute_risk(np.array(fitted_weights)[:, None]).item()
        < min_risk + 1e-3
    )
