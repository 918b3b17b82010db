from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, size

from shelflake.errors import InvalidRequestError
from shelflake.functions import (
    audiences,
    dates,
    extra,
    json_text,
    prices,
    sizes,
    text,
    titles,
    urls,
    vectors,
)
from shelflake.parameters import build_date_or_today, build_optional_date
from tests.brute_force.values import INVALID_JSON, parse_strict_json
from tests.support import evaluate

ROOT = "https://t.example"
BASE = "https://t.example/en"


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function's output for cases given as a dict or (input, expected) pairs."""

    def assert_cases(function, cases, data_type="string"):
        pairs = list(cases.items()) if isinstance(cases, dict) else cases
        inputs = [value for value, _ in pairs]
        assert list(zip(inputs, evaluate(spark, function, inputs, data_type))) == pairs

    return assert_cases


def test_trim_handles_all_unicode_whitespace(check):
    padded = f"{text.WHITE_SPACE}a  b{text.WHITE_SPACE}"
    check(
        text.trim,
        {padded: "a  b", "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}", None: None},
    )
    check(text.squeeze, {padded: "a b"})


def test_price_parsing_accepts_only_plain_finite_numbers(check):
    valid = {" 12.5\t": 12.5, "+.5": 0.5, "3.": 3.0, "-1E2": -100.0, "007": 7.0}
    invalid = dict.fromkeys(
        [
            None,
            "",
            "NaN",
            "Infinity",
            "1e999",
            "12d",
            "0x1p3",
            "1,299.00",
            "₱9",
            "٣",
            ".",
        ]
    )
    check(prices.to_price, valid | invalid)
    check(prices.price_or_zero, {"-5": 0.0, "abc": 0.0, "5": 5.0})
    check(
        lambda price: prices.price_or_zero(price, keep_negative=True),
        {"-5": -5.0, None: 0.0},
    )


def test_parses_displayed_prices(check):
    check(
        prices.displayed_amount,
        {"₱7,495.50": 7495.5, "1₱2": 12.0, "Sale, 100": None, "soon": None, None: None},
    )
    cases = {
        "₱2,499.00 ₱1,999.00": [1999.0, 2499.0],
        "1299.00": [299.0, 299.0],
        "₱999": [0.0, 0.0],
        None: [0.0, 0.0],
    }
    check(lambda price_text: array(*prices.parse_displayed_prices(price_text)), cases)


def test_extraction_and_cleaning_remove_different_prefixes(check):
    check(
        titles.without_audience,
        {
            "Men’s Glide": "Glide",
            "Kids' Glide": "Glide",
            "Kid Glide": "Kid Glide",
            None: "",
        },
    )
    check(
        titles.clean_title,
        {
            "Men’s Glide": "Men’s Glide",
            "Kids' Glide": "Kids' Glide",
            " kid\nMen's  Glide ": "Men's Glide",
            None: "",
        },
    )


def test_title_from_url(check):
    cases = {
        f"{ROOT}/road/glide-x2a/1.html?from=a/b": "Glide X2A",
        f"{ROOT}/ÉTÉ--o'neil//": "Été O'Neil",
        f"{ROOT}/only.html": "Only.Html",
        f"{ROOT}?a=/b": "",
        "": "",
    }
    check(titles.title_from_url, cases)


def test_substring_and_whole_word_matching(check):
    cases = {"Escape Run": True, "Dri-FIT Tee": False, "T-SHIRT": True}
    check(
        lambda title: titles.contains_any_keyword(title, titles.CLOTHING_KEYWORDS),
        cases,
    )
    check(
        lambda title: titles.contains_word(title, "cap"),
        {"Escapade": False, "Escape CAP2": True, "écap": True},
    )


def test_resolves_urls(check):
    common_cases = {
        "http://x/a": "http://x/a",
        "//c/a": "https://c/a",
        "/a": f"{ROOT}/a",
        "": "",
        None: "",
    }
    link_cases = common_cases | {" a.jpg ": f"{BASE}/a.jpg", " ": ""}
    check(lambda href: urls.resolve_link_url(href, lit(ROOT), lit(BASE)), link_cases)
    check(
        lambda src: urls.resolve_asset_url(src, lit(ROOT)),
        common_cases | {"a.jpg": "a.jpg"},
    )
    feed_cases = {
        "/w?anchor=48&count=240": f"{ROOT}/w?anchor=0&count=1000",
        "http://x/w": "http://x/w",
        "": None,
    }
    check(lambda link: urls.resolve_feed_url(link, lit(ROOT)), feed_cases)
    check(
        lambda link: urls.resolve_feed_url(link, lit(None)),
        {"/w": None, "http://x/w": "http://x/w"},
    )


def test_parses_genders_from_list_and_scalar_formats(check):
    list_cases = {
        "['Male']": ["male"],
        "[ \"a,b\" , '' ]": ["a,b", ""],
        r'["5\" heel"]': ['5" heel'],
        "[]": [],
    }
    check(
        audiences.to_genders,
        list_cases | {"FEMALE": ["female"], "[male]": ["[male]"], " ": [], None: []},
    )


def test_unisex_normalization_rules(check):
    with_kids = ["male", "female", "kids"]
    check(
        audiences.unisex_if_only_both,
        [(["male", "female", "male"], ["unisex"]), (with_kids, with_kids)],
        "array<string>",
    )
    union_cases = [
        ([with_kids], ["unisex"]),
        ([["male"], ["kids", "male"]], ["kids", "male"]),
        ([], []),
    ]
    check(audiences.unite_genders, union_cases, "array<array<string>>")


def test_sorts_and_filters_sizes(check):
    check(
        sizes.sort_sizes,
        [(["10 C", "2 Y", "2 C", "1 Y"], ["1 Y", "2 C", "2 Y", "10 C"])],
        "array<string>",
    )
    labels = ["10", "12.5", None, "6.5", "10"]
    check(sizes.allowed_size_range, [(labels, ["6.5", "10"])], "array<string>")
    check(sizes.keep_allowed_sizes, [(labels, ["10", "6.5", "10"])], "array<string>")


def test_json_validation_is_strict(check):
    valid = [
        '{"a": 1, "a": 2}',
        "null",
        ' "x" ',
        "1e999",
        '{"a": {"b": [[]]}}',
        '{"a": "\\u00e9"}',
    ]
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "01",
        "1,2",
        "1] x",
        "[1,]",
        "{'a': 1}",
        '{"a": 1} x',
        '{"a": "\t"}',
        '{"a": 01}',
    ]
    check(json_text.is_json, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


JSON_PARTS = st.sampled_from(['{"a": ', '"a"', ", ", "null", *'{}[],:"\\01.e-'])


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(JSON_PARTS, max_size=7).map("".join), min_size=100, max_size=100)
)
def test_json_validation_matches_standard_library(spark, texts):
    texts += [f'{{"a": {value}}}' for value in texts]
    assert evaluate(spark, json_text.is_json, texts) == [
        parse_strict_json(value) is not INVALID_JSON for value in texts
    ]


def test_unpack_extra_preserves_number_formatting(check):
    cases = {
        '{"sizes": [7, 8.50, 7.0, 1e1, -0, null, "a \\" 9"]}': [
            "7",
            "8.50",
            "7.0",
            "1e1",
            "-0",
            None,
            'a " 9',
        ],
        '{"sizes": "9"}': None,
        '[{"sizes": []}]': None,
    }
    check(lambda value: extra.unpack_extra(value)["sizes"], cases)


def test_parses_large_arrays_without_truncation(check):
    sizes_text = ", ".join(['"7"', "8.5"] * 30_000)
    check(
        lambda value: size(extra.unpack_extra(value)["sizes"]),
        {f'{{"sizes": [{sizes_text}]}}': 60_000},
    )
    check(
        lambda value: size(audiences.to_genders(value)), {str(["a"] * 60_000): 60_000}
    )


def test_vectors_round_ties_to_even(check):
    cases = [
        ([0.0078125, 0.0234375, -1e-9, 2.0**100], [0.007812, 0.023438, 0.0, 2.0**100]),
        (None, None),
    ]
    check(vectors.round_vector, cases, "array<float>")


def test_utc_date(check):
    cases = {datetime(2025, 5, 1, 23, 59, 59, 999_999, UTC): date(2025, 5, 1)}
    check(
        dates.utc_date,
        cases | {datetime(1969, 12, 31, 23, tzinfo=UTC): date(1969, 12, 31)},
        "timestamp",
    )


def test_missing_date_parts_default_to_today():
    assert build_date_or_today(None, "04", "0", today=date(2025, 5, 12)) == date(
        2025, 4, 12
    )


def test_optional_date_accepts_all_parts_or_none():
    assert build_optional_date("2025", " 4 ", 13) == date(2025, 4, 13)
    assert build_optional_date(None, "", " ") is None


@pytest.mark.parametrize(
    "parts", [("2025", "4", ""), (2025, 2, 30), ("x", 1, 1), (0, 0, 0)]
)
def test_partial_and_invalid_dates_are_rejected(parts):
    with pytest.raises(InvalidRequestError):
        build_optional_date(*parts)
