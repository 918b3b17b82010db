"""Value parsing and row grouping helpers for the reference implementations."""

import ast
import json
import math
import re
from collections import defaultdict

ALLOWED_SIZES = [
    f"{half_sizes / 2:g}" for half_sizes in range(12, 27) if half_sizes != 25
]
INVALID_JSON = object()


def parse_strict_json(text, **options):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, **options)
    except (TypeError, ValueError):
        return INVALID_JSON


def get_nested(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def number(text):
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", (text or "").strip()
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def is_json_string_array(text):
    try:
        items = ast.literal_eval(text.strip())
    except (AttributeError, SyntaxError, ValueError):
        return False
    return isinstance(items, list) and all(isinstance(item, str) for item in items)


def first(values, default=None):
    """Return the first value that is not None, or the default."""
    return next((value for value in values if value is not None), default)


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups
