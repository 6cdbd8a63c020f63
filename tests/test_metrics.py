import numpy as np
import pandas as pd
import pytest

from plinth.functions.sql import derive_columns
from plinth.operators import metrics
from tests.support import NAN, create_df, collect_rows, count_shuffled_rows


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    rng = np.random.default_rng(7)
    target = rng.uniform(0.3, 2, 400)
    noise_stds = {"pred_a": 0.05, "pred_b": 0.1, "pred_c": 0.06}
    predictions = {
        name: target + rng.normal(0, std, 400) for name, std in noise_stds.items()
    }
    return pd.DataFrame(
        {
            "fold": rng.choice(3, 400, p=[0.7, 0.2, 0.1]),
            "log_price": target,
            **predictions,
        }
    )


def reference_metrics(
    scores: pd.DataFrame, prediction: pd.Series
) -> tuple[float, float]:
    """Return MAPE on prices and R2 on log prices, each averaged over folds."""
    price = np.expm1(scores.log_price)
    folds = scores.fold
    mape = (abs(np.expm1(prediction) - price) / price).groupby(folds).mean() * 100
    r2 = 1 - ((prediction - scores.log_price) ** 2).groupby(
        folds
    ).mean() / scores.log_price.groupby(folds).var(0)
    return mape.mean(), r2.mean()


def test_city_error_averages_folds_with_at_least_five_rows(spark):
    def make_rows(
        city: str | None, fold: int, count: int, predicted_price: float
    ) -> list[tuple]:
        return [(city, fold, np.log1p(1.0), np.log1p(predicted_price))] * count

    rows = (
        make_rows("pune", 0, 5, 1.1)
        + make_rows("pune", 1, 20, 0.7)
        + make_rows("pune", 2, 4, 9.0)
    )
    rows += make_rows("kota", 0, 4, 1.5) + make_rows(None, 0, 9, 1.5)
    errors_df = metrics.city_errors(
        create_df(
            spark, "city string, fold int, log_price double, prediction double", rows
        )
    )
    assert collect_rows(errors_df) == [("pune", 2, 25, 20.0)]


def test_cv_metrics_weight_folds_equally_and_ignore_invalid_rows(spark, scores):
    invalid_pdf = pd.DataFrame(
        {"fold": [0, 0, 4], "log_price": [0.0, 1.0, NAN], "pred_a": [1.0, np.inf, 1.0]}
    )
    scored_df = derive_columns(
        spark.createDataFrame(pd.concat([scores, invalid_pdf])), prediction="pred_a"
    )
    assert collect_rows(metrics.cv_metrics(scored_df)) == [
        pytest.approx((400, 3, *reference_metrics(scores, scores.pred_a)))
    ]


def test_best_blend_minimizes_mape_over_weight_grid(spark, scores):
    def blend_mape(a: float, b: float) -> float:
        return reference_metrics(
            scores, a * scores.pred_a + b * scores.pred_b + (1 - a - b) * scores.pred_c
        )[0]

    best = metrics.find_best_blend(spark.createDataFrame(scores)).first()
    weight_grid = [
        (a / 20, b / 20)
        for a in range(3, 14)
        for b in range(3, 14)
        if 1 <= 20 - a - b <= 14
    ]
    assert (best.weight_a, best.weight_b) == min(
        weight_grid, key=lambda weights: blend_mape(*weights)
    )
    assert best.weight_a + best.weight_b + best.weight_c == pytest.approx(1)
    assert (best.n_rows, best.cv_mape) == (
        400,
        pytest.approx(blend_mape(best.weight_a, best.weight_b)),
    )


def test_blend_search_aggregates_rows_before_exploding_weight_grid(spark, scores):
    invalid_pdf = scores.head(3).assign(
        log_price=[0.0, 1.0, 1.0], pred_a=[1.0, np.inf, 1.0], pred_b=[1.0, 1.0, NAN]
    )
    num_partitions = 40
    partial_pdf = scores.assign(pred_c=scores.pred_c.where(scores.index % 4 > 0))
    scored_df = (
        spark.createDataFrame(pd.concat([partial_pdf, invalid_pdf]))
        .repartition(num_partitions)
        .localCheckpoint()
    )
    assert count_shuffled_rows(metrics.find_best_blend(scored_df)) < 30 * num_partitions

    best = metrics.find_best_blend(scored_df).first()
    filled_pred_c = partial_pdf.pred_c.fillna(partial_pdf.pred_b)
    blended = (
        best.weight_a * partial_pdf.pred_a
        + best.weight_b * partial_pdf.pred_b
        + best.weight_c * filled_pred_c
    )
    assert (best.n_rows, best.cv_mape) == (
        400,
        pytest.approx(reference_metrics(partial_pdf, blended)[0]),
    )


def test_release_thresholds_are_inclusive(spark):
    cases = {
        (22.0, 0.82): True,
        (22.01, 0.9): False,
        (20.0, 0.819): False,
        (None, 0.9): False,
        (20.0, NAN): False,
    }
    thresholds = metrics.ReleaseThresholds()
    runs_df = create_df(
        spark,
        "n int, cv_mape double, cv_r2 double",
        ((n, *c) for n, c in enumerate(cases)),
    )
    assert [thresholds.passes(*metric_values) for metric_values in cases] == list(
        cases.values()
    )
    assert [
        status == "PASS"
        for status in collect_rows(
            derive_columns(runs_df, gate=thresholds.verdict()), "gate"
        )
    ] == list(cases.values())


def test_price_quote_blends_available_model_families(spark, rules):
    prediction = np.log1p(2.0001)
    rows = [
        {
            "score_id": 1,
            "city": "pune",
            "area": 1000.5,
            "pred_a": prediction,
            "pred_b": NAN,
            "pred_c": prediction,
        },
        {"score_id": 2, "city": None, "area": 0.0, "pred_b": prediction},
        {"score_id": 3, "city": "pune", "area": 1000.0},
    ]
    quote_exprs = metrics.price_quote(
        metrics.weighted_mean(metrics.DEFAULT_BLEND_WEIGHTS), "area", rules
    )
    quotes_df = derive_columns(create_df(spark, "holdout_scores", rows), **quote_exprs)
    assert collect_rows(
        quotes_df, "band", "prediction_cr", "low", "high", "price_per_sqft"
    ) == [
        (0.155, 2.0, 1.69, 2.31, 19991),
        (0.22, 2.0, 1.56, 2.44, None),
        (0.155, None, None, None, None),
    ]
