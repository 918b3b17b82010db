import random
import re

import numpy as np
import pytest

from shelflake.llm import decontamination
from shelflake.llm.decontamination import (
    TilingConfig,
    find_benchmark_matches,
    flag_contamination,
    greedy_string_tiling,
)
from shelflake.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    read_rows,
    generate_sentence,
)
from tests.support import collect_sorted_tuples


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def find_tiles_brute_force(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        match_lengths = np.zeros((len(item) + 1, len(text) + 1), int)
        for start in reversed(range(len(item))):
            match_lengths[start, :-1] = np.where(
                [term == item[start] for term in text],
                match_lengths[start + 1, 1:] + 1,
                0,
            )
        item_start, text_start = divmod(int(match_lengths.argmax()), len(text) + 1)
        if (length := int(match_lengths.max())) < min_match:
            return sorted(tiles)
        (
            item[item_start : item_start + length],
            text[text_start : text_start + length],
        ) = ["used"] * length, ["taken"] * length
        tiles.append((item_start, text_start, length))


@pytest.mark.parametrize("min_match", [1, 2, 3])
def test_greedy_string_tiling_selects_longest_match_first(min_match):
    rng = np.random.default_rng(min_match)
    for _ in range(150):
        item, text = (
            rng.choice([11, 23], rng.integers(30), p=[0.7, 0.3]) for _ in range(2)
        )
        assert greedy_string_tiling(item, text, min_match) == find_tiles_brute_force(
            item, text, min_match
        )


@pytest.mark.parametrize("filter_bits", [6, 26])
def test_seed_join_finds_all_pairs_even_with_saturated_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    rng = random.Random(1)
    benchmark_items = [
        [*"abab"[: rng.randrange(5)], *rng.choices("abcd", k=rng.randrange(14))]
        for _ in range(25)
    ]
    texts = [rng.choices("abcdx", k=rng.randrange(50)) for _ in range(40)]
    expected = [
        (doc_id, item_id, tiles)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(benchmark_items)
        if (tiles := find_tiles_brute_force(item, text, 3))
        if 5 * sum(tile[2] for tile in tiles) >= 3 * len(item)
        or max(tile[2] for tile in tiles) >= 5
    ]
    document_rows, benchmark_rows = (
        list(enumerate(map(" ".join, token_lists)))
        for token_lists in (texts, benchmark_items)
    )
    matches_df = find_benchmark_matches(
        create_documents_df(spark, document_rows),
        items(spark, benchmark_rows),
        TilingConfig(3, 0.6, 5),
    )
    actual = collect_sorted_tuples(matches_df, "doc_id", "item_id", "tiles")
    assert len(expected) > 20
    assert [
        (doc_id, item_id, [tuple(tile.values()) for tile in tiles])
        for doc_id, item_id, tiles in actual
    ] == expected


def test_flags_reordered_and_reworded_items_among_edge_case_rows(spark):
    rng = random.Random(1)
    sentences = [generate_sentence(rng, 10) for _ in range(4)]
    item = " ".join(sentences)
    injected_rows = [
        (101, f"{generate_prose(rng)} {item.upper()} {generate_prose(rng)}"),
        (102, f" {generate_sentence(rng)}\n".join(reversed(sentences))),
        (
            103,
            " ".join(
                "changed" if position % 10 == 9 else word
                for position, word in enumerate(item.split())
            ),
        ),
        (104, f"{sentences[0]} " * 4),
        (105, " ".join(item.split()[5:19])),
        (None, item),
        (None, item),
    ]
    benchmark_df = items(
        spark,
        [
            (7, item),
            (7, item),
            (5, item),
            (8, None),
            (9, "one"),
            (None, generate_sentence(rng)),
        ],
    )
    flagged_df = flag_contamination(
        create_documents_df(spark, make_edge_case_documents() + injected_rows),
        benchmark_df,
    )
    assert flagged_df.count() == len(make_edge_case_documents() + injected_rows)
    assert collect_sorted_tuples(
        flagged_df.filter("contaminated"), "doc_id", "n_items", "item_id", "coverage"
    ) == [
        (None, 2, 5, 1.0),
        (None, 2, 5, 1.0),
        (101, 2, 5, 1.0),
        (102, 2, 5, 1.0),
        (103, 2, 5, 0.9),
        (105, 2, 5, 0.35),
    ]


def test_flags_exactly_the_samples_containing_a_benchmark_item(spark, samples):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_texts = [
        normalize(text) for (text,) in read_rows(samples, "benchmark", ["text"])
    ]
    expected = [
        (doc_id, any(map(normalize(text).__contains__, benchmark_texts)))
        for doc_id, text in sorted(read_rows(samples))
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_tuples(
            benchmark_contamination(spark, samples), "doc_id", "contaminated"
        )
        == expected
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_sorted_tuples(
        flag_contamination(
            create_documents_df(spark, [(1, "a b c d e")]), items(spark, [])
        ),
        "contaminated",
    ) == [(False,)]
