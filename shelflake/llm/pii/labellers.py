"""Labelling functions that vote on candidate PII spans. Each abstains on the PII kinds it does not cover."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from shelflake.llm.pii import gazetteers
from shelflake.llm.support.weak_labels import AccuracyPrior, vote


def _any_of(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


_FORMAT_PATTERNS = {
    "email": r"(?i)^\S+@\S+$|[\[({](?:at|dot)[\])}]| at .+ dot | @ ",
    "ip": r"^[0-9.]+$|^\p{XDigit}{3,4}:.*:",
    "card": r"^(?:[0-9][ .-]?){14,19}$",
    "phone": r"^\+|^(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}$|^\(?0[0-9]{1,4}\)?[ ./-].{7,}",
    "secret": r"^(?=.*\p{L})(?=.*[^\p{L}_.-])[^()<>{}\[\]]+$|^[A-Z]{20}$",
    "iban": r"^(?:[A-Z0-9] ?){15,34}$",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "address": r"^[1-9]",
    "name": r"^\S+(?: \S+){0,2}$",
}

_GAZETTEER_PATTERNS = {
    "email": rf"(?i)\b{_any_of(gazetteers.TOP_LEVEL_DOMAINS)}$",
    # Issuer (IIN) prefixes of the major card networks.
    "card": r"^(?:4|5[1-5]|2[2-7]|3[04-8]|6[025])",
    "address": rf" {_any_of(gazetteers.STREET_TYPES)}$",
    "name": rf"^{_any_of(gazetteers.GIVEN_NAMES)}(?: |$)|(?:^| ){_any_of(gazetteers.FAMILY_NAMES)}$",
}

_NON_PII_PATTERNS = {
    "card": r"^([0-9])(?:\1|\D)*+$",
    "phone": r"^\D*([0-9])(?:\1|\D)*+$|^[0-9]{1,3}(?:[. ][0-9]{3})++$|^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$",
    "secret": rf"(?i){_any_of(gazetteers.PLACEHOLDERS)}|^\$|^(.)\1*+$",
    "name": rf"(?:^| ){_any_of(gazetteers.NON_PERSON_WORDS)}(?: |$)|(?:^| )(\S++) \1(?: |$)",
}


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    """Return whether a span field matches the pattern for the span's kind, or null if that kind has no pattern."""
    return coalesce(
        *(
            when(span.kind == kind, span[field].rlike(pattern))
            for kind, pattern in patterns.items()
        )
    )


def _to_signed_vote(condition: Column) -> Column:
    return coalesce(condition.cast("int") * 2 - 1, lit(0))


def has_usual_form(span: Column) -> Column:
    return _to_signed_vote(_matches_kind_pattern(span, "value", _FORMAT_PATTERNS))


def checks_out(span: Column) -> Column:
    return _to_signed_vote(span.checks_out)


def is_in_gazetteer(span: Column) -> Column:
    is_known_key = when(
        (span.kind == "secret")
        & span.value.rlike(f"^{_any_of(gazetteers.KEY_PREFIXES)}"),
        True,
    )
    return _to_signed_vote(
        coalesce(
            _matches_kind_pattern(span, "value", _GAZETTEER_PATTERNS), is_known_key
        )
    )


def is_not_on_stop_list(span: Column) -> Column:
    return _to_signed_vote(~_matches_kind_pattern(span, "value", _NON_PII_PATTERNS))


def is_announced(span: Column) -> Column:
    """Vote on the context keywords before the span. Dates are common, so a date with no cue gets a negative vote."""
    cue_patterns = {
        kind: rf"(?iu)(?<!\p{{L}}){_any_of(words.split())}(?!\p{{L}})"
        for kind, words in gazetteers.CUES.items()
    }
    has_cue = _matches_kind_pattern(span, "before", cue_patterns)
    is_non_personal = span.before.rlike(
        rf"(?i)\b{_any_of(gazetteers.NEGATIVE_CUES)}(?: no| number| id)?\W*$"
    )
    is_non_person_name = span.value.rlike(
        _NON_PII_PATTERNS["name"]
    ) & ~span.value.rlike(_GAZETTEER_PATTERNS["name"])
    has_ambiguous_cue = _matches_kind_pattern(
        span, "before", {"name": rf"(?i)\b{_any_of(gazetteers.BODY_CUES)}\W*$"}
    )
    is_non_personal |= has_ambiguous_cue & is_non_person_name
    return vote(has_cue, is_non_personal | ((span.kind == "birth_date") & ~has_cue))


# The priors assume high recall and lower specificity: real PII rarely fails a check, especially a checksum,
# but non-PII text often passes some of them.
LABELLERS: dict[Callable[[Column], Column], AccuracyPrior] = {
    has_usual_form: AccuracyPrior(on_positives=0.95, on_negatives=0.6),
    checks_out: AccuracyPrior(on_positives=0.999, on_negatives=0.6),
    is_in_gazetteer: AccuracyPrior(on_positives=0.8, on_negatives=0.6),
    is_not_on_stop_list: AccuracyPrior(on_positives=0.995, on_negatives=0.3),
    is_announced: AccuracyPrior(on_positives=0.97, on_negatives=0.85),
}
