"""Weak supervision: training a classifier from noisy labellers without ground-truth labels.

A labeller votes positive (1) or negative (-1) on an example, or abstains (0). Expectation-maximisation estimates each
labeller's per-class accuracy from their agreement across all examples (Dawid and Skene, 1979). This gives every
example a probabilistic label, on which a linear scorer is trained. The label model treats examples with the same
votes identically, so it only needs the count of each vote pattern: at most ``3 ** labellers`` values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, when

from shelflake.llm.support.documents import require
from shelflake.workspace import stage

_SAMPLING_RANGE = 1 << 40

# The prior's weight is a fraction of the example count, so that it regularizes large and small corpora equally.
_PRIOR_WEIGHT_FRACTION = 0.005
_MIN_PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class AccuracyPrior:
    """A labeller's prior accuracy on positive and on negative examples."""

    on_positives: float
    on_negatives: float


@dataclass(frozen=True)
class LabelModel:
    """The fraction of positive examples, and each labeller's accuracy on positive and on negative examples."""

    positive_share: float
    on_positives: np.ndarray
    on_negatives: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        positive_weights = np.log(self.on_positives / (1 - self.on_negatives))
        negative_weights = np.log(self.on_negatives / (1 - self.on_positives))
        prior_log_odds = np.log(self.positive_share / (1 - self.positive_share))
        return sigmoid(
            prior_log_odds
            + (votes > 0) @ positive_weights
            - (votes < 0) @ negative_weights
        )


@dataclass(frozen=True)
class WeakClassifier:
    """The labeller names, a label model for each kind of example, and the scorer's feature weights."""

    labellers: Sequence[str]
    label_models: Mapping[str, LabelModel]
    weights: np.ndarray


def vote(is_positive: Column, is_negative: Column) -> Column:
    """Return a labeller's vote: 1 for positive, -1 for negative or 0 to abstain. Negative wins if both are true."""
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_weak_classifier(
    examples: DataFrame,
    priors: Mapping[str, AccuracyPrior],
    features: Column,
    num_features: int,
    max_examples: int,
) -> WeakClassifier:
    """Fit the label models on all ``examples``, and the scorer on a sample of at most ``max_examples``.

    Each example has a ``kind``, ``votes`` ordered like the labellers in ``priors``, and a sampling hash ``draw``.
    ``features`` evaluates to its sparse features, an array of ``slot`` and ``value`` structs. The sample is
    stratified with about the same number of examples per vote pattern, so that rare patterns are represented.
    """
    require(max_examples >= 1, "The scorer needs at least one example")
    patterns = sorted(examples.groupBy("kind", "votes").count().collect())
    if not patterns:
        return WeakClassifier(list(priors), {}, np.zeros(num_features))
    kinds, votes, counts = map(np.array, zip(*patterns))
    models, labels = {}, np.zeros(len(patterns))
    for kind in np.unique(kinds).tolist():
        models[kind] = fit_label_model(
            votes[kinds == kind], counts[kinds == kind], list(priors.values())
        )
        labels[kinds == kind] = models[kind].posterior(votes[kinds == kind])

    sampling_rates = _compute_sample_cap(counts, 0.95 * max_examples) / counts
    strata = pa.table(
        {
            "kind": kinds,
            "votes": list(votes.astype(np.int32)),
            "label": labels,
            "rate": sampling_rates,
        }
    )
    labelled = examples.join(
        broadcast(examples.sparkSession.createDataFrame(strata)), ["kind", "votes"]
    )
    sample = labelled.withColumn(
        "turn", pmod("draw", lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE / col("rate")
    ).filter("turn < 1")
    # Materialize the sample so that no task needs separate Python workers for the votes and the features.
    sample = stage(sample, "sample").select("turn", "label", features.alias("features"))
    sample = sample.orderBy("turn").limit(max_examples).toArrow()
    weights = fit_scorer(
        sample["features"].combine_chunks(), sample["label"], num_features
    )
    return WeakClassifier(list(priors), models, weights)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    priors: Sequence[AccuracyPrior],
    max_iter: int = 500,
) -> LabelModel:
    """Fit a label model to vote patterns and their counts by expectation-maximisation, with one prior per labeller."""
    on_positives, on_negatives = np.array(list(map(astuple, priors))).T
    prior_weight = max(_PRIOR_WEIGHT_FRACTION * counts.sum(), _MIN_PRIOR_WEIGHT)

    def estimate_accuracy(
        weights: np.ndarray, correct_vote: int, prior_accuracy: np.ndarray
    ) -> np.ndarray:
        num_correct = weights @ (votes == correct_vote)
        num_votes = weights @ (votes != 0)
        return (num_correct + prior_accuracy * prior_weight) / (
            num_votes + prior_weight
        )

    model = LabelModel(0.5, on_positives, on_negatives)
    for _ in range(max_iter):
        labels = model.posterior(votes)
        model = LabelModel(
            (counts @ labels + prior_weight / 2) / (counts.sum() + prior_weight),
            estimate_accuracy(counts * labels, 1, on_positives),
            estimate_accuracy(counts * (1 - labels), -1, on_negatives),
        )
        if np.abs(model.posterior(votes) - labels).max() < 1e-9:
            break
    return model


def fit_scorer(
    features: pa.Array,
    labels: pa.Array,
    num_features: int,
    num_steps: int = 250,
    weight_decay: float = 1e-5,
) -> np.ndarray:
    """Fit a logistic regression on probabilistic labels using Nesterov's accelerated gradient descent."""
    rows, columns, values = _to_sparse_entries(features)
    targets = labels.to_numpy()
    step_size = 1 / (np.bincount(rows, values**2).mean() / 4 + weight_decay)
    weights = lookahead = np.zeros(num_features)
    for step in range(num_steps):
        errors = (
            sigmoid(np.bincount(rows, lookahead[columns] * values, len(targets)))
            - targets
        )
        gradient = (
            np.bincount(columns, errors[rows] * values, num_features) / len(targets)
            + weight_decay * lookahead
        )
        previous_weights = weights
        weights = lookahead - step_size * gradient
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights


def score(features: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the predicted probability of the positive class for each feature array."""
    rows, columns, values = _to_sparse_entries(features)
    return sigmoid(np.bincount(rows, weights[columns] * values, len(features)))


def _to_sparse_entries(features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, values = features.flatten().flatten()
    return (
        pc.list_parent_indices(features).to_numpy(),
        indices.to_numpy().astype(np.intp),
        values.to_numpy(),
    )


def _compute_sample_cap(counts: np.ndarray, sample_size: float) -> float:
    """Return the largest per-pattern cap that keeps the total sample within ``sample_size``."""
    sorted_counts = np.sort(counts)
    return (
        (sample_size - (np.cumsum(sorted_counts) - sorted_counts))
        / np.arange(len(counts), 0, -1)
    ).max()
