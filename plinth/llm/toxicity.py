"""Toxicity scoring that detects insults and threats by matching clauses against a pattern grammar.

The default model needs no training. Labelled data can refine it in three steps, each a Spark job:
extend the lexicon with words and stems associated with toxic documents, estimate the weights of negated,
reported and untargeted matches, and calibrate the score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from plinth.functions.sql import derive_columns, lit, is_in, project, aggregate_by
from plinth.llm.arrays import (
    to_list_array,
    sigmoid,
    offsets_to_row_indices,
    split_batches,
)
from plinth.llm.clauses import (
    ClauseMatcher,
    ClauseScores,
    iter_lexicon_keys,
    tokenize,
    compute_word_keys,
)
from plinth.llm.frames import READABLE_TEXT, map_text, expand_struct, working_tables
from plinth.llm.grammar import CONTEXT_WEIGHTS, VOCABULARY, TokenContext, TokenKind

TOXICITY_THRESHOLD = 0.5

# Maximum number of labelled documents used for fitting, sampled by a hash of `doc_id`.
MAX_EXAMPLES = 100_000

_BUILT_IN_LEXICON = VOCABULARY[TokenKind.INSULT] + VOCABULARY[TokenKind.EPITHET]

# Default weight of a built-in insult, and the pseudo-count (in documents) given to prior weights when smoothing.
_INSULT_WEIGHT = 0.8
_PRIOR_DOCUMENTS = 2

# Default coefficients for `_compute_features`, and the strength of the L2 regularization towards them.
_DEFAULT_COEFFICIENTS = (-4.0, 6.0, 0.5, 0.5, 0.0)
_PRIOR_STRENGTH = 0.2
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon, context weights, and logistic coefficients that map clause scores to a probability."""

    insults: dict[int, float] = field(
        default_factory=lambda: dict.fromkeys(
            compute_word_keys(_BUILT_IN_LEXICON), _INSULT_WEIGHT
        )
    )
    context_weights: dict[TokenContext, float] = field(
        default_factory=lambda: dict(CONTEXT_WEIGHTS)
    )
    coefficients: tuple[float, ...] = _DEFAULT_COEFFICIENTS


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model to `labels` (doc_id, label). Return the default model unless both classes are present."""
    with working_tables(docs.sparkSession) as materialize:
        labelled_df = docs.select("doc_id", "text").join(
            F.broadcast(_sample_labels(materialize(labels), max_examples)), "doc_id"
        )
        # Deduplicate, or every rare word in a heavily duplicated text would look predictive of its label.
        examples_df = materialize(
            project(labelled_df, text=READABLE_TEXT, label="int(label)").distinct()
        )
        bytes_by_label = dict(
            aggregate_by(
                examples_df, ["label"], bytes="sum(octet_length(text) + 1)"
            ).collect()
        )
        if len(bytes_by_label) < 2:
            return ToxicityModel()

        default_lexicon = ToxicityModel().insults
        candidates = _find_lexicon_candidates(
            examples_df, bytes_by_label, default_lexicon
        )
        weights = default_lexicon | {
            row.key: _smoothed_toxic_rate(
                row.toxic, row.clean, default_lexicon.get(row.key, 0.5)
            )
            for row in candidates
        }
        matches_df = _featurize_examples(examples_df, ToxicityModel(weights)).where(
            "entry != 0"
        )
        match_counts = aggregate_by(
            matches_df,
            ["entry", "context"],
            toxic="count_if(label = 1)",
            clean="count_if(label = 0)",
        ).toPandas()

        # Drop words that only co-occur with insults: they are rarely or never a toxic document's strongest match.
        toxic_counts = match_counts.groupby("entry").toxic.sum()
        spurious_keys = {
            row.key for row in candidates if toxic_counts.get(row.key, 0) <= row.clean
        } - default_lexicon.keys()
        insults = {
            key: weight for key, weight in weights.items() if key not in spurious_keys
        }
        match_counts = match_counts[~match_counts.entry.isin(spurious_keys)]
        context_weights = {
            context: _smoothed_toxic_rate(
                *match_counts.loc[
                    match_counts.context == context.value, ["toxic", "clean"]
                ].sum(),
                weight,
            )
            for context, weight in CONTEXT_WEIGHTS.items()
        }

        features_df = _featurize_examples(
            examples_df, ToxicityModel(insults, context_weights)
        )
        training_data = (
            aggregate_by(features_df, ["features", "label"], documents="count(*)")
            .limit(max_examples)
            .toArrow()
        )
        return ToxicityModel(insults, context_weights, _fit_coefficients(training_data))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Add `score` (0 to 1), `n_clauses` (matched clause count) and `worst_clause` (lowercased, null if no match).

    The score depends only on the full `text`, so duplicate rows get the same score. Null and empty texts are scored
    like any other text with no match. Ties for `worst_clause` are broken by lowest lexicon key, then by earliest
    position. Empty input returns an empty DataFrame.
    """
    return expand_struct(docs, _build_score_column(model or ToxicityModel()))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel | None = None,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return docs.where(
        _build_score_column(model or ToxicityModel())["score"] < threshold
    )


def _build_score_column(model: ToxicityModel) -> Column:
    matcher = ClauseMatcher(model.insults, model.context_weights)
    coefficients = np.array(model.coefficients)

    def score_batch(texts: pa.Array) -> pa.Array:
        matches = matcher.find(texts)
        columns = [
            sigmoid(_compute_features(matches) @ coefficients),
            matches.clauses,
            pa.array(matches.excerpt, pa.string()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["score", "n_clauses", "worst_clause"]
        )

    return map_text(score_batch, "score double, n_clauses bigint, worst_clause string")


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample labels by a hash of `doc_id`, pre-filtering so that the sort sees little more than `sample_size` rows."""
    fraction = min((1.1 * sample_size + 100) / max(labels.count(), 1), 1.0)
    hashed_df = derive_columns(
        labels.select("doc_id", "label"),
        draw=f"pmod(xxhash64(doc_id), {2**40}) / {2**40}",
    )
    return (
        hashed_df.where(f"draw < {lit(fraction)}")
        .orderBy("draw", "doc_id")
        .limit(sample_size)
        .drop("draw")
    )


def _find_lexicon_candidates(
    examples_df: DataFrame,
    bytes_by_label: dict[int, int],
    default_lexicon: dict[int, float],
) -> list[Row]:
    """Return (key, toxic, clean) counts for built-in insults and entries significantly associated with toxicity.

    An entry is counted once per distinct word that it matches in a document. Under the null hypothesis,
    counts are split between toxic and clean documents in proportion to `bytes_by_label`.
    """

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=2**22):
            words = tokenize(batch["text"])
            row_indices = offsets_to_row_indices(words.bounds)
            _, unique_idx = np.unique(
                words.hashes + row_indices.view(np.uint64), return_index=True
            )
            distinct_words = words._replace(
                lengths=words.lengths[unique_idx],
                heads=words.heads[unique_idx],
                hashes=words.hashes[unique_idx],
            )
            labels = batch["label"].to_numpy()[row_indices[unique_idx]]
            for word_indices, keys in iter_lexicon_keys(distinct_words):
                grouped = pa.table(
                    {"key": keys, "label": labels[word_indices]}
                ).group_by("key", use_threads=False)
                counts = grouped.aggregate([("label", "sum"), ("label", "count")])
                yield from counts.select(
                    ["key", "label_sum", "label_count"]
                ).to_batches()

    partial_counts_df = examples_df.mapInArrow(
        count_keys, "key bigint, label_sum bigint, label_count bigint"
    )
    base_rate = bytes_by_label[1] / sum(bytes_by_label.values())
    key_stats_df = derive_columns(
        aggregate_by(
            partial_counts_df,
            ["key"],
            toxic="sum(label_sum)",
            clean="sum(label_count - label_sum)",
        ),
        built_in=is_in("key", default_lexicon),
        rate="toxic / (toxic + clean)",
        # Log-likelihood ratio of the entry's observed toxic rate against the base rate.
        evidence=f"toxic * ln(rate / {lit(base_rate)}) + coalesce(clean * ln((1 - rate) / {lit(1 - base_rate)}), 0)",
    )
    # Raise the threshold with the amount of text to correct for multiple comparisons.
    is_significant = f"rate > {lit((1 + base_rate) / 2)} AND evidence > {lit(math.log(sum(bytes_by_label.values())))}"
    return (
        key_stats_df.where(f"built_in OR ({is_significant})")
        .select("key", "toxic", "clean")
        .collect()
    )


def _featurize_examples(examples_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each example's label, features, and the entry and context of its strongest match (0 if none)."""
    matcher = ClauseMatcher(model.insults, model.context_weights)

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matches = matcher.find(batch["text"])
            features = _compute_features(matches)
            feature_vectors = to_list_array(
                features.ravel(), features.shape[1] * np.arange(len(batch) + 1)
            )
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "features": feature_vectors,
                    "entry": matches.entry,
                    "context": matches.context,
                }
            )

    return examples_df.mapInArrow(
        featurize_partition,
        "label int, features array<double>, entry bigint, context bigint",
    )


def _compute_features(matches: ClauseScores) -> np.ndarray:
    """Build the feature matrix: intercept, top score, remaining score, log total, and a length term for lone matches."""
    top_score = np.minimum(matches.worst, 1)
    remaining_score = np.clip(matches.total - top_score, 0, 1)
    length_term = (
        top_score * (1 - remaining_score) * np.clip(np.log(matches.words / 300), -2, 2)
    )
    return np.column_stack(
        [
            np.ones(len(top_score)),
            top_score,
            remaining_score,
            np.log1p(matches.total),
            length_term,
        ]
    )


def _fit_coefficients(training_data: pa.Table) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards the default coefficients, using damped Newton steps."""
    features = np.stack(training_data["features"].to_numpy())
    labels = training_data["label"].to_numpy()
    counts = training_data["documents"].to_numpy()
    prior = coefficients = np.array(_DEFAULT_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        scores = sigmoid(features @ coefficients)
        gradient = features.T @ (counts * (scores - labels)) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * counts * scores * (1 - scores)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(np.abs(step).max(), 1)
    return tuple(coefficients.tolist())


def _smoothed_toxic_rate(n_toxic: int, n_clean: int, prior: float) -> float:
    return (n_toxic + _PRIOR_DOCUMENTS * prior) / (n_toxic + n_clean + _PRIOR_DOCUMENTS)
