"""PII detection using weak supervision.

High-recall patterns generate candidate spans, and pattern, gazetteer and context labellers vote on each one.
Expectation-maximisation over the whole corpus estimates each labeller's reliability per kind of span, and the
resulting probabilistic labels train the classifier that makes the final prediction. Spans that strictly match an
email address, IPv4 address, card number or international phone number are reported regardless of their score.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    from_json,
    greatest,
    lit,
    lower,
    ltrim,
    pmod,
    regexp_replace,
    rtrim,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
)

from shelflake.llm.pii.candidates import find_candidate_spans
from shelflake.llm.pii.labellers import LABELLERS
from shelflake.llm.support.documents import with_derived_columns, sanitized_text
from shelflake.llm.support.weak_labels import WeakClassifier, fit_weak_classifier
from shelflake.workspace import stage

NUM_FEATURES = 1 << 14


def fit_span_classifier(
    documents: DataFrame, max_examples: int = 8192
) -> WeakClassifier:
    """Estimate the labellers' reliability on all candidates, and train the classifier on at most ``max_examples``."""
    span = col("span")
    spans_df = documents.select(explode(_candidates_with_votes()).alias("span"))
    spans_df = spans_df.withColumns(
        {"draw": xxhash64(span), "features": _extract_features(span)}
    )
    examples_df = stage(
        spans_df.select("span.kind", "span.votes", "draw", "features"), "candidates"
    )
    priors = {labeller.__name__: prior for labeller, prior in LABELLERS.items()}
    return fit_weak_classifier(
        examples_df, priors, col("features"), NUM_FEATURES, max_examples
    )


def detect_pii(
    documents: DataFrame, model: WeakClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``pii_spans``, an array of structs with ``kind``, ``start``, ``end``, ``is_strict`` and ``score``.

    Spans are sorted by kind and start. Offsets are in code points, and ends are exclusive. Only strict spans of
    different kinds can overlap. Null text or text without PII yields an empty array. If no ``model`` is given, one is
    fitted on the input documents. The document id does not affect the result, and no shuffle is needed.
    """
    model = model or fit_span_classifier(documents)
    weights = from_json(lit(json.dumps(model.weights.tolist())), "array<double>")

    def score_span(span: Column) -> Column:
        margin = aggregate(
            _extract_features(span),
            lit(0.0),
            lambda acc, feature: acc + weights[feature.slot] * feature.value,
        )
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "is_strict")
        )
        return struct(*fields, (1 / (1 + exp(-margin))).alias("score"))

    def score_and_filter(spans: Column) -> Column:
        return F.filter(
            transform(spans, score_span),
            lambda span: span.is_strict | (span.score > threshold),
        )

    return with_derived_columns(
        documents,
        _candidates_with_votes(),
        lambda spans: {"pii_spans": score_and_filter(spans)},
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each of a text's ``pii_spans`` with a placeholder such as ``[EMAIL]``. Overlapping spans are merged."""

    def replace_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(text, acc.end + 1, span.start - acc.end)
        segment = when(
            span.start >= acc.end,
            concat(preceding_text, lit("["), upper(span.kind), lit("]")),
        )
        return struct(
            concat_ws("", acc.text, segment).alias("text"),
            greatest(acc.end, span.end).alias("end"),
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc.text, substr(text, acc.end + 1))

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    initial_value = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(
        sort_array(sortable_spans), initial_value, replace_span, append_remainder
    )


def _candidates_with_votes() -> Column:
    def with_votes(span: Column) -> Column:
        return span.withField(
            "votes", array(*(labeller(span) for labeller in LABELLERS))
        )

    return transform(find_candidate_spans(sanitized_text()), with_votes)


def _extract_features(span: Column) -> Column:
    """Build features from the votes, the span's shape and its adjacent words, each hashed with the span's kind."""
    shape = regexp_replace(regexp_replace(span.value, r"\p{L}+", "a"), "[0-9]", "0")
    features = [
        (span.votes, 1.0),
        *((span.votes[index], 0.5) for index in range(len(LABELLERS))),
        (shape, 0.3),
        (lower(substring_index(rtrim(span.before), " ", -1)), 0.3),
        (lower(substring_index(ltrim(span.after), " ", 1)), 0.3),
    ]
    slots = [
        pmod(F.hash(span.kind, lit(index), feature), lit(NUM_FEATURES))
        for index, (feature, _) in enumerate(features)
    ]
    values = [lit(value) for _, value in features]
    return array(
        *(
            struct(slot.alias("slot"), value.alias("value"))
            for slot, value in zip(slots, values)
        )
    )
