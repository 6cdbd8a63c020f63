"""Value new listings with a model trained on earlier snapshots, and compare asking prices to the estimate's band.

To avoid target leakage, no feature depends on the price of the listing being valued. The tier is the
city's static tier, and the encodings and medians are fitted on the training rows and stored with the models.
"""

from pyspark.sql import DataFrame

from plinth.domain import FEATURES, TARGET
from plinth.errors import MissingDataError
from plinth.functions.sql import case_when, derive_columns, lit, project, aggregate_by
from plinth.models.bundles import Bundle
from plinth.models.ensemble import blend_families
from plinth.models.validation import TrainingSet, fit_folds
from plinth.operators.features import FeaturizerConfig
from plinth.operators.metrics import DEFAULT_PRICE_MARGIN, cv_metrics
from plinth.operators.quantiles import medians
from plinth.plans.clean import fit_cleaning
from plinth.plans.workspace import Workspace
from plinth.session import run_concurrently
from plinth.settings import Settings
from plinth.sources.inputs import InputReader
from plinth.sources.partitions import snapshot_filter
from plinth.sources.scratch import stash
from plinth.sources.snapshots import as_listings

VERDICTS = ("below", "within", "above")

# These features and the rating have no default value, so they are imputed with training medians.
_AREA_FEATURES = [name for name in FEATURES if "area" in name]


def train_valuation(workspace: Workspace, settings: Settings = Settings()) -> Bundle:
    """Train the ensemble on all snapshots before each city's latest, and save it with its quality gate result."""
    store = workspace.snapshots
    rules = workspace.inputs.city_rules
    history_df = store.read().filter(
        f"{rules.supports('folder_city')} AND NOT {snapshot_filter(store.newest(rules.cities))}"
    )
    cleaned_df = stash(
        fit_cleaning(as_listings(history_df), rules, settings.cleaning).cleaned()
    )
    if cleaned_df.isEmpty():
        raise MissingDataError(
            "there are no usable listings before the newest snapshots to train on"
        )

    featurizer = FeaturizerConfig.fit(
        cleaned_df, workspace.inputs.amenity_rules, settings.features.smoothing
    )
    features_df = stash(featurizer.apply(cleaned_df, tier=rules.setting("static_tier")))
    training_set, feature_medians = run_concurrently(
        workspace.spark,
        lambda: TrainingSet.prepare(features_df, FEATURES, settings.training.splitting),
        lambda: medians(features_df, **{name: name for name in _AREA_FEATURES})
        | {"avg_rating": featurizer.usual_rating},
    )
    ensemble, oof_df = blend_families(
        training_set, fit_folds(training_set, settings.training.families)
    )
    gate_result = (
        project(cv_metrics(oof_df), gate=settings.training.gate.verdict()).first().gate
    )
    bundles = workspace.valuation_bundles
    return bundles.load(
        bundles.save(
            ensemble, featurizer.encodings.table, gate_result, medians=feature_medians
        )
    )


def value_listings(
    cleaned_df: DataFrame, inputs: InputReader, bundle: Bundle
) -> DataFrame:
    """Estimate each cleaned listing's price and classify its asking price against the band, without refitting."""
    if (feature_medians := bundle.manifest.get("medians")) is None:
        raise MissingDataError(
            f"version {bundle.version} was not trained for valuing listings"
        )
    rules = inputs.city_rules
    featurizer = FeaturizerConfig(
        inputs.amenity_rules, bundle.encodings, None, has_gaps=False
    )
    features_df = featurizer.apply(cleaned_df, tier=rules.setting("static_tier"))
    imputed_df = derive_columns(
        features_df,
        **{
            name: f"coalesce({name}, {lit(median)})"
            for name, median in feature_medians.items()
        },
    )
    below, within, above = map(lit, VERDICTS)
    out_of_band_cases = [
        ("price < estimate_cr * (1 - band)", below),
        ("price > estimate_cr * (1 + band)", above),
    ]
    return project(
        bundle.ensemble.predict(imputed_df),
        *(
            "row_id",
            "city",
            "price",
            TARGET,
            "city_encoded",
            "locality_encoded",
            "avg_rating",
        ),
        band=rules.setting("band", otherwise=DEFAULT_PRICE_MARGIN),
        prediction="prediction",
        estimate_cr="expm1(prediction)",
        verdict=case_when(out_of_band_cases, within),
        model_version=lit(bundle.version),
    )


def run_valuation(
    workspace: Workspace, cleaned_df: DataFrame, bundle: Bundle
) -> DataFrame:
    """Overwrite the `valuations` table and publish each city's MAPE and verdict shares."""
    table = workspace.table("valuations")
    table.replace(value_listings(cleaned_df, workspace.inputs, bundle))
    city_metrics_df = aggregate_by(
        table.read(),
        ["city", "model_version"],
        listings="count(*)",
        mape="100 * avg(try_divide(abs(estimate_cr - price), price))",
        **{
            f"share_{verdict}": f"avg(int(verdict = {lit(verdict)}))"
            for verdict in VERDICTS
        },
    )
    workspace.reports.publish("valuation_by_city", city_metrics_df)
    return table.read()
