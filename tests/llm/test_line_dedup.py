import random

import duckdb
import pytest

from shelflake.errors import InvalidRequestError
from shelflake.llm import line_dedup
from shelflake.llm.line_dedup import LineDedupConfig, remove_repeated_lines
from shelflake.llm.queries import deduplicated_lines
from shelflake.llm.support.edit_distance import is_within_edit_distance
from tests.llm.corpus import create_documents_df, make_edge_case_documents, read_rows
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples


def apply_random_edits(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        position = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        inserted, n_deleted = rng.choice(
            [(rng.choice(alphabet), 0), (rng.choice(alphabet), 1), ("", 1)]
        )
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


def deduplicate_lines_brute_force(rows, config):
    seen, lines_by_length = set(), {}
    for doc_id, text in sorted(rows):
        removed_lines = []
        for line_no, line in enumerate(
            line.strip(" \t\v\f\r") for line in text.split("\n")
        ):
            lengths = range(
                len(line) - config.max_edits, len(line) + config.max_edits + 1
            )
            candidates = [
                candidate
                for length in lengths
                for candidate in lines_by_length.get(length, ())
            ]
            matches = (
                is_within_edit_distance(line, candidate, config.max_edits)
                for candidate in candidates
            )
            is_near_duplicate = len(line) >= config.min_fuzzy_chars and any(matches)
            if len(line) >= config.min_chars and (line in seen or is_near_duplicate):
                removed_lines.append(line_no)
            seen.add(line)
            if len(line) >= config.min_fuzzy_chars:
                lines_by_length.setdefault(len(line), set()).add(line)
        deduplicated_text = "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in removed_lines
        )
        yield {
            "doc_id": doc_id,
            "text": deduplicated_text,
            "n_removed": len(removed_lines),
            "removed_lines": removed_lines,
        }


def test_banded_edit_distance_matches_full_levenshtein():
    rng = random.Random(1)
    left_texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(3_000)]
    right_texts = [
        apply_random_edits(rng, text, rng.randrange(9), "abc") for text in left_texts
    ]
    distances = duckdb.execute(
        "SELECT levenshtein(unnest(?), unnest(?))", [left_texts, right_texts]
    ).fetchall()
    for left, right, (distance,) in zip(left_texts, right_texts, distances):
        assert [is_within_edit_distance(left, right, limit) for limit in range(6)] == [
            distance <= limit for limit in range(6)
        ]


def test_removes_exactly_the_duplicate_lines_from_samples(spark, samples):
    expected = list(
        deduplicate_lines_brute_force(read_rows(samples), LineDedupConfig())
    )
    assert_same_rows(deduplicated_lines(spark, samples), expected)


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupConfig(),
        LineDedupConfig(0, 1, 1),
        LineDedupConfig(2, 2, 3),
        LineDedupConfig(4, 5, 12),
    ],
    ids=repr,
)
def test_finds_near_duplicates_for_any_edit_position_and_line_length(spark, rule):
    rng, alphabet, lines = random.Random(rule.max_edits), "abcdé軽🥾", []
    for length in [*range(1, 150), *range(1, 150)]:
        line = "".join(rng.choices(alphabet, k=length))
        lines += [
            line,
            apply_random_edits(
                rng, line, rule.max_edits + (rng.random() < 0.25), alphabet
            ),
        ]
    lines += [
        f"Made-up footer that many pages have, number {rng.getrandbits(20)}"
        for _ in range(150)
    ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::90])) for doc_id in range(90)]

    deduplicated_df = remove_repeated_lines(
        create_documents_df(spark, rows), rule, tile_side=8
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "removed_lines"),
        list(deduplicate_lines_brute_force(rows, rule)),
    )


def test_avoids_all_pairs_comparison_of_templated_lines(spark, monkeypatch):
    rng = random.Random(1)
    alphabet = "abcdefghijklmnopqrstuvwxyzé"
    notices = [
        f"Made-up notice: read the whole story under {''.join(rng.choices(alphabet, k=14))}"
        for _ in range(500)
    ]
    lines = [
        *notices,
        *(apply_random_edits(rng, line, 3, alphabet) for line in notices[:200]),
        *(line[:-3] for line in notices[-20:]),
    ]
    lines += [
        f"This is page {page_no} of a made-up report that goes on and on"
        for page_no in range(10_000, 10_700)
    ]
    rows = list(enumerate(rng.sample(lines, len(lines))))
    original_near_repeats = line_dedup.near_repeats
    tile_row_counts = []

    def near_repeats_spy(tiled_df, max_edits):
        tile_row_counts.append(tiled_df.count())
        return original_near_repeats(tiled_df, max_edits)

    monkeypatch.setattr(line_dedup, "near_repeats", near_repeats_spy)
    deduplicated_df = remove_repeated_lines(
        create_documents_df(spark, rows), tile_side=16
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "removed_lines"),
        list(deduplicate_lines_brute_force(rows, LineDedupConfig())),
    )
    assert sum(tile_row_counts) < 35 * len(rows)


def test_keeps_short_duplicates_only_if_configured_and_ignores_surrounding_whitespace(
    spark,
):
    rows = [
        (1, "}\n\na longer line\r\n}\n\n  a longer line"),
        (2, "a longer line"),
        (3, "a longer lime"),
    ]
    assert collect_sorted_tuples(
        remove_repeated_lines(create_documents_df(spark, rows)), "doc_id", "text"
    ) == [
        (1, "}\n\na longer line\r\n"),
        (2, ""),
        (3, "a longer lime"),
    ]
    assert collect_sorted_tuples(
        remove_repeated_lines(
            create_documents_df(spark, rows), LineDedupConfig(min_chars=10)
        ),
        "doc_id",
        "text",
    ) == [
        (1, "}\n\na longer line\r\n}\n"),
        (2, ""),
        (3, "a longer lime"),
    ]


def test_handles_edge_case_documents(spark):
    rows = make_edge_case_documents()
    actual = collect_rows(remove_repeated_lines(create_documents_df(spark, rows)))
    assert len(actual) == len(rows)
    assert sorted(
        (row["doc_id"], row["text"]) for row in actual if row["removed_lines"]
    ) == [(6, ""), (7, "")]
    assert all(
        (row["doc_id"], row["text"]) in rows
        for row in actual
        if not row["removed_lines"]
    )


def test_rejects_config_where_all_short_lines_would_match():
    with pytest.raises(InvalidRequestError):
        LineDedupConfig(max_edits=5, min_chars=1, min_fuzzy_chars=5)
