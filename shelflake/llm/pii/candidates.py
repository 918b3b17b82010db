"""Regex-based detection of candidate PII spans. All patterns match within a single line and limit backtracking."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from shelflake.llm.pii.gazetteers import (
    CUES,
    FAMILY_NAMES,
    GIVEN_NAMES,
    KEY_PREFIXES,
    SECRET_NAMES,
    STREET_TYPES,
    TITLES,
)
from shelflake.llm.support.arrays import lengths_to_offsets, lengths_to_parent_indices
from shelflake.llm.support.documents import sliced_udf

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "secret", "iban", "ssn", "birth_date", "address", "name")
CONTEXT_CHARS = 32

_FIELDS = {
    "kind": ("string", pa.string()),
    "start": ("int", pa.int32()),
    "end": ("int", pa.int32()),
    "is_strict": ("boolean", pa.bool_()),
    "checks_out": ("boolean", pa.bool_()),
    "value": ("string", pa.string()),
    "before": ("string", pa.string()),
    "after": ("string", pa.string()),
}


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_card(value: str, min_digits: int = 16) -> bool:
    return min_digits <= len(digits := _extract_digits(value)) <= 19 and _passes_luhn(
        digits
    )


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value).version == 6
    except ValueError:
        return False


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


class _DetectionRule(NamedTuple):
    """A regex rule that detects one kind of PII.

    ``hint`` is a prefilter: ``pattern`` only runs on lines that match it. The first capture group of ``pattern`` is
    the span, and ``check`` optionally validates its value, for example with a checksum.
    """

    kind: str
    hint: str
    pattern: str
    check: Callable[[str], bool] | None = None


_WORD = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"
_NAME = rf"(?:[A-Z]\. )?(?:O'|Mc)?{_WORD}(?:-{_WORD})?"
_TITLE = rf"(?:{'|'.join(TITLES)})\.?"
_NAME_CUE = rf"(?i:{'|'.join(CUES['name'].split())})(?:[.,:][ \t]*+|[ \t]++)"
_FULL_NAME = rf"{_NAME} {_NAME}\b"
_AT, _DOT = (rf"(?: ?[\[({{]{word}[\])}}] ?| {word} )" for word in ("at", "dot"))
_SECRET_NAME = rf"(?i:{'|'.join(SECRET_NAMES)})[\"']? ?[:=]"
_KEY_PREFIX = f"(?:{'|'.join(KEY_PREFIXES)})"
_DIGIT = "[0-9]"
_CAPITALS = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+ [A-ZÀ-ÖØ-Þ]"

_STRICT_RULES = (
    # The second alternative consumes a non-email token in one step, so the search does not retry at each character.
    _DetectionRule(
        "email",
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
    ),
    _DetectionRule("ip", _DIGIT, r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})", _is_ipv4),
    _DetectionRule("card", _DIGIT, r"([0-9](?:[ -]?[0-9])+)", _is_card),
    _DetectionRule("phone", _DIGIT, r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone),
)

# Ordered by priority: when spans overlap, the earlier rule takes precedence.
_LOOSE_RULES = (
    _DetectionRule(
        "secret", _SECRET_NAME, rf"{_SECRET_NAME} ?[\"']?([^\s\"']{{5,}}[^\s\"'.,;])"
    ),
    _DetectionRule("secret", _KEY_PREFIX, rf"\b({_KEY_PREFIX}[A-Za-z0-9_-]{{16,}})"),
    _DetectionRule(
        "email",
        r"(?i:[\[({](?:at|dot)[\])}]| dot )|@",
        rf"(?i)(?<![\w.%+-])([\w.%+-]{{1,64}}+(?:{_AT}| ?@ ?)[\w-]{{1,63}}+(?:(?:{_DOT}|\.)[\w-]{{1,63}}+){{1,5}})",
    ),
    _DetectionRule(
        "iban",
        _DIGIT,
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _is_iban,
    ),
    _DetectionRule(
        "ip",
        ":[0-9A-Fa-f]*:",
        r"(?i)(?<![\w:])([0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){1,7})(?![\w:])",
        _is_ipv6,
    ),
    _DetectionRule("ssn", _DIGIT, r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
    _DetectionRule(
        "card",
        _DIGIT,
        r"\b([0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5})\b",
        lambda value: _is_card(value, min_digits=13),
    ),
    _DetectionRule(
        "birth_date",
        _DIGIT,
        r"(?<![\w./-])([0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})\b",
    ),
    _DetectionRule(
        "phone", _DIGIT, r"((?:\+?1 )?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4})\b", _is_phone
    ),
    _DetectionRule(
        "phone",
        _DIGIT,
        r"(?<![\w.+-])((?:\([0-9]{2,5}\) ?|[0-9]{1,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,6}){0,4}|[0-9]{10,11})\b",
        _is_phone,
    ),
    _DetectionRule(
        "address",
        _DIGIT,
        rf"\b([0-9]{{1,5}} (?:{_WORD} ){{1,3}}(?:{'|'.join(STREET_TYPES)}))\b",
    ),
    _DetectionRule(
        "name",
        f"{_TITLE} |ame is |ame: ",
        rf"\b(?:{_TITLE}|[Nn]ame is|[Nn]ame:) ({_NAME}(?: {_NAME})?)\b",
    ),
    _DetectionRule(
        "name", _CAPITALS, rf"\b(?=[A-Z])((?:{'|'.join(GIVEN_NAMES)}) {_NAME})\b"
    ),
    _DetectionRule("name", _CAPITALS, rf"\b({_WORD} (?:{'|'.join(FAMILY_NAMES)}))\b"),
    # With consecutive cue words, match the name after the last one.
    _DetectionRule(
        "name", _CAPITALS, rf"\b{_NAME_CUE}(?!{_NAME_CUE}{_FULL_NAME})({_FULL_NAME})"
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return the candidate PII spans in a non-null text with their values and context, sorted by kind and start."""
    fields = ", ".join(f"{name} {sql_type}" for name, (sql_type, _) in _FIELDS.items())
    return sliced_udf(_find_candidates_batch, f"array<struct<{fields}>>")(text)


def _find_candidates_batch(texts: pa.Array) -> pa.Array:
    """Prefilter lines with one combined hint regex, then run the individual rules on the few that match."""
    lines = pc.split_pattern(texts, "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    lines = lines.flatten()
    doc_indices = lengths_to_parent_indices(line_counts)
    starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    starts = starts[:-1] - starts[lengths_to_offsets(line_counts)[doc_indices]]
    hints = sorted({rule.hint for rule in (*_STRICT_RULES, *_LOOSE_RULES)})
    matched = np.flatnonzero(
        pc.match_substring_regex(lines, "|".join(hints)).to_numpy(zero_copy_only=False)
    )

    spans_by_doc: list[list[tuple]] = [[] for _ in range(len(texts))]
    for doc_index, offset, line in zip(
        doc_indices[matched].tolist(),
        starts[matched].tolist(),
        lines.take(matched).to_pylist(),
    ):
        spans_by_doc[doc_index].extend(
            _search_line(
                line, offset, {hint for hint in hints if re.search(hint, line)}
            )
        )
    sorted_spans = (
        sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
        for spans in spans_by_doc
    )
    return pa.array(
        sorted_spans,
        pa.list_(
            pa.struct({name: arrow_type for name, (_, arrow_type) in _FIELDS.items()})
        ),
    )


def _search_line(line: str, offset: int, hints: set[str]) -> Iterator[tuple]:
    covered_mask = bytearray(len(line))
    for is_strict, rules in ((True, _STRICT_RULES), (False, _LOOSE_RULES)):
        matches = (
            (rule, match)
            for rule in rules
            if rule.hint in hints
            for match in re.finditer(rule.pattern, line)
        )
        for rule, match in matches:
            value, (start, end) = match[1], match.span(1)
            if value is None or (not is_strict and 1 in covered_mask[start:end]):
                continue
            is_valid = rule.check(value) if rule.check else None
            if not is_strict or is_valid is not False:
                covered_mask[start:end] = b"\x01" * len(value)
                before = line[max(start - CONTEXT_CHARS, 0) : start]
                after = line[end : end + CONTEXT_CHARS]
                yield rule.kind, offset + start, offset + end, is_strict, is_valid, value, before, after
