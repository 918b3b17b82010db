"""Weakly supervised text quality classification: a label model combines heuristic votes to train a linear scorer.

The heuristics use surface features rather than semantics, so they need no word lists. They assume a script with
space-delimited words and mostly abstain on other scripts. This is not a toxicity filter: offensive prose still passes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from shelflake.llm.support.arrays import is_run_start, to_list_array
from shelflake.llm.support.documents import (
    with_derived_columns,
    sliced_udf,
    sanitized_text,
)
from shelflake.llm.support.hashing import mix64
from shelflake.llm.support.weak_labels import (
    AccuracyPrior,
    WeakClassifier,
    fit_weak_classifier,
    score,
    vote,
)
from shelflake.llm.support.words import split_words

NUM_FEATURES = 1 << 13

# Each heuristic rarely rejects prose, but detects only some kinds of low-quality text.
_LABELLER_PRIOR = AccuracyPrior(on_positives=0.99, on_negatives=0.3)

# A word shape is a bitmask of the character classes of the word's bytes.
_LOWER, _UPPER, _NOT_ASCII, _DIGIT, _FULL_STOP, _EXCLAMATION, _PUNCTUATION, _SYMBOL = (
    1 << bit for bit in range(8)
)
_LETTER = _LOWER | _UPPER | _NOT_ASCII
_CHAR_CLASS_BYTES = {
    _LOWER: range(ord("a"), ord("z") + 1),
    _UPPER: range(ord("A"), ord("Z") + 1),
    _NOT_ASCII: range(0x80, 0x100),
    _DIGIT: b"0123456789",
    _FULL_STOP: b".?",
    _EXCLAMATION: b"!",
    _PUNCTUATION: b",;:'\"()-",
    0: b" \t\n\v\f\r",
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (flag for flag in _CHAR_CLASS_BYTES if byte in _CHAR_CLASS_BYTES[flag]), _SYMBOL
    )
    for byte in range(256)
)

# Each metric is a fraction of a text's words, except "variety", which is log(distinct words) / log(1 + total words).
_METRIC_NAMES = (
    "lettered",
    "plain",
    "shouted",
    "exclaimed",
    "symbolic",
    "numeric",
    "stops",
    "brief",
    "echoed",
    "variety",
)


def heuristic_votes(metrics: Column) -> dict[str, Column]:
    """Return the vote of each labelling function, keyed by name.

    The heuristics overlap on purpose: each kind of low-quality text triggers several, and the label model learns from
    that agreement. Single-defect heuristics only vote negative or abstain, since lacking one defect does not make a
    text prose.
    """
    word_count = metrics.words
    plain_ratio = metrics.plain
    sentence_end_ratio = metrics.stops
    short_word_ratio = metrics.brief
    always_false = lit(False)
    return {
        "has_plain_words": vote(
            plain_ratio >= 0.75,
            (plain_ratio < 0.3) | (plain_ratio < 0.6) & (word_count >= 15),
        ),
        "has_sentences": vote(
            sentence_end_ratio.between(0.02, 0.4),
            ~sentence_end_ratio.between(0.005, 0.6) & (word_count >= 50),
        ),
        "has_function_words": vote(
            short_word_ratio.between(0.12, 0.7),
            ~short_word_ratio.between(0.06, 0.9) & (word_count >= 30),
        ),
        "has_varied_words": vote(
            metrics.variety >= 0.75, (metrics.variety < 0.6) & (word_count >= 3)
        ),
        "lacks_letters": vote(always_false, metrics.lettered < 0.55),
        "shouts": vote(always_false, (metrics.shouted > 0.5) & (word_count >= 3)),
        "exclaims": vote(always_false, (metrics.exclaimed > 0.35) & (word_count >= 3)),
        "is_full_of_symbols": vote(always_false, metrics.symbolic > 0.3),
        "is_full_of_numbers": vote(always_false, metrics.numeric > 0.5),
        "echoes": vote(always_false, metrics.echoed > 0.4),
    }


def fit_quality_model(documents: DataFrame, max_examples: int = 4096) -> WeakClassifier:
    """Estimate the labellers' accuracies on all documents, and train the scorer on at most ``max_examples``."""
    metrics_udf = sliced_udf(
        _compute_metrics,
        ", ".join(f"{name} double" for name in ("words", *_METRIC_NAMES)),
    )
    with_metrics = documents.select(sanitized_text().alias("text")).withColumn(
        "measures", metrics_udf("text")
    )
    votes = heuristic_votes(col("measures"))
    examples = with_metrics.withColumns(
        {
            "kind": lit("document"),
            "votes": array(*votes.values()),
            "draw": xxhash64("text"),
        }
    )
    features = sliced_udf(
        lambda texts: _TextProfile(texts).features(),
        "array<struct<slot int, value float>>",
    )("text")
    return fit_weak_classifier(
        examples,
        dict.fromkeys(votes, _LABELLER_PRIOR),
        features,
        NUM_FEATURES,
        max_examples,
    )


def classify_quality(
    documents: DataFrame, model: WeakClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` (the probability that the text is prose) and ``keep`` (score >= ``threshold``).

    If ``model`` is omitted, one is fitted on ``documents``. A text with no words scores 0, but length alone is not
    penalised. Scoring ignores the document id and needs no shuffle.
    """
    weights = (model or fit_quality_model(documents)).weights

    def score_batch(texts: pa.Array) -> pa.Array:
        profile = _TextProfile(texts)
        return pa.array(score(profile.features(), weights) * (profile.words > 0))

    quality_score = sliced_udf(score_batch, "double")(sanitized_text())
    return with_derived_columns(
        documents,
        quality_score,
        lambda value: {"quality_score": value, "keep": value >= threshold},
    )


class _TextProfile:
    """Word statistics for a batch of texts, used by both the labelling functions and the scorer."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts)
        doc_indices = words.owners()
        hashes = words.hashes()
        char_classes = np.frombuffer(
            words.data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8
        )
        shapes = np.bitwise_or.reduceat(char_classes, words.starts)
        self.words = words.counts()
        totals = np.maximum(self.words, 1)
        self._shapes = (
            np.bincount(256 * doc_indices + shapes, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            / totals[:, None]
        )

        doc_word_keys = np.sort(doc_indices << 40 | (hashes >> 24).view(np.int64))
        run_starts = np.flatnonzero(is_run_start(doc_word_keys))
        self._word_owners = doc_word_keys[run_starts] >> 40
        self._word_slots = doc_word_keys[run_starts] % NUM_FEATURES
        self._word_shares = (
            np.diff(run_starts, append=len(doc_word_keys)) / totals[self._word_owners]
        )

        def compute_shape_ratio(
            include_flags: int, exclude_flags: int = 0
        ) -> np.ndarray:
            return self._shapes @ (
                (np.arange(256) & include_flags > 0)
                & (np.arange(256) & exclude_flags == 0)
            )

        def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
            return np.bincount(doc_indices, mask, len(texts)) / totals

        is_repeat = ~is_run_start(hashes, doc_indices)
        is_plain = (
            (shapes & (_LOWER | _NOT_ASCII) > 0)
            & (shapes & (_DIGIT | _SYMBOL | _EXCLAMATION) == 0)
            & ~is_repeat
        )
        self.measures = {
            "lettered": compute_shape_ratio(_LETTER),
            "plain": compute_word_ratio(is_plain),
            "shouted": compute_shape_ratio(_UPPER, _LOWER),
            "exclaimed": compute_shape_ratio(_EXCLAMATION),
            "symbolic": compute_shape_ratio(_SYMBOL),
            "numeric": compute_shape_ratio(_DIGIT),
            "stops": compute_shape_ratio(_FULL_STOP | _EXCLAMATION),
            "brief": compute_word_ratio(is_plain & (words.ends - words.starts <= 3)),
            "echoed": compute_word_ratio(is_repeat),
            "variety": np.log(
                np.maximum(np.bincount(self._word_owners, minlength=len(texts)), 1)
            )
            / np.log1p(totals),
        }

    def features(self) -> pa.Array:
        """Return a sparse vector of hashed features for each text.

        Words and word shapes are weighted by the square root of their relative frequency. Each metric is bucketed
        into bins of width 0.1.
        """
        batch_indices = np.arange(len(self.words))
        shape_doc_indices, shapes = np.nonzero(self._shapes)
        feature_groups = [
            (self._word_owners, self._word_slots, np.sqrt(self._word_shares)),
            (
                shape_doc_indices,
                mix64(shapes) % NUM_FEATURES,
                np.sqrt(self._shapes[shape_doc_indices, shapes]),
            ),
            *(
                (
                    batch_indices,
                    mix64((10 * metric + 1e-9).astype(np.int64), salt) % NUM_FEATURES,
                    np.full(len(batch_indices), 0.5),
                )
                for salt, metric in enumerate(self.measures.values(), 1)
            ),
        ]
        doc_indices, feature_indices, values = map(np.concatenate, zip(*feature_groups))
        order = np.argsort(doc_indices, kind="stable")
        fields = [
            feature_indices[order].astype(np.int32),
            values[order].astype(np.float32),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["slot", "value"]),
            np.bincount(doc_indices),
        )


def _compute_metrics(texts: pa.Array) -> pa.Array:
    profile = _TextProfile(texts)
    fields = [
        profile.words.astype(np.float64),
        *(profile.measures[name] for name in _METRIC_NAMES),
    ]
    return pa.StructArray.from_arrays(fields, ["words", *_METRIC_NAMES])
