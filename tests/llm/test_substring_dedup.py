import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelflake.llm.queries import DEDUPLICATED_PASSAGES_SQL, deduplicated_passages
from shelflake.llm.substring_dedup import (
    anchor_keys,
    find_long_factors,
    remove_repeated_passages,
)
from shelflake.llm.support import shared_keys
from shelflake.llm.support.arrays import lengths_to_parent_indices
from shelflake.llm.support.words import split_words
from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    run_sql,
    generate_sentence,
)
from tests.support import (
    assert_same_rows,
    executed_plans,
    get_shuffle_write_bytes,
    collect_sorted_tuples,
)


def test_query_matches_reference_sql(spark, mixed_corpus):
    expected = run_sql(mixed_corpus, DEDUPLICATED_PASSAGES_SQL)
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same_rows(deduplicated_passages(spark, mixed_corpus), expected)


@pytest.mark.parametrize(
    ("min_words", "block_words", "chunk"), [(6, 5, 1 << 20), (9, 256, 64)]
)
def test_removes_exactly_the_repeated_ngrams_from_small_vocabulary_texts(
    spark, monkeypatch, min_words, block_words, chunk
):
    monkeypatch.setattr(shared_keys, "POSTINGS_PER_CHUNK", chunk)
    monkeypatch.setattr(shared_keys, "MAX_TASKS", 3)
    rng = random.Random(min_words)
    texts = [
        rng.choices(["a", "aa", "A"], [6, 3, 1], k=rng.randrange(70)) for _ in range(60)
    ]
    seen, expected = set(), []
    for words in texts:
        ngrams = [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(min_words)
        }
        expected.append(
            (
                [
                    word
                    for position, word in enumerate(words)
                    if position not in removed_positions
                ],
                len(removed_positions),
            )
        )
        seen.update(ngrams)

    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, list(enumerate(map(" ".join, texts)))),
        min_words,
        block_words,
    )
    assert [
        (text.split(), n_removed)
        for _, text, n_removed in collect_sorted_tuples(
            deduplicated_df, "doc_id", "text", "n_removed"
        )
    ] == expected


def test_hot_keys_are_combined_map_side_before_single_index_shuffle(spark):
    def compute_block_keys(texts):
        hashes, counts = split_words(texts).windows(13)
        return hashes, lengths_to_parent_indices(counts), np.zeros(len(hashes))

    duplicates_df = (
        spark.range(0, 2_000, 1, 2)
        .toDF("doc_id")
        .withColumn("text", lit(generate_prose(random.Random(1), 9)))
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with executed_plans(spark) as plans:
        links_df = shared_keys.link_shared_keys(
            duplicates_df, compute_block_keys, lit(250)
        )
    assert links_df.count() == 1_999
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 100 * 2_000
    assert (
        sum(
            "Exchange" in line and "shard" in line
            for plan in plans
            for line in plan.splitlines()
        )
        == 1
    )


@pytest.mark.parametrize(("min_words", "block_words"), [(13, 16), (13, 1), (1, 4)])
def test_finds_minimum_length_passage_at_any_block_offset(
    spark, min_words, block_words
):
    def make_document(passage, doc_id, prefix_length):
        unique_words = [
            f"own{doc_id}-{position}" for position in range(prefix_length + doc_id % 3)
        ]
        return doc_id, " ".join(
            unique_words[:prefix_length] + passage + unique_words[prefix_length:]
        )

    rows, expected = [], []
    for pair_index in range(20 * 20):
        passage = [f"shared{pair_index}-{position}" for position in range(min_words)]
        source_offset, duplicate_offset = divmod(pair_index, 20)
        rows += [
            make_document(passage, 2 * pair_index, source_offset),
            make_document(passage, 2 * pair_index + 1, duplicate_offset),
        ]
        expected += [
            [],
            [{"start": duplicate_offset, "end": duplicate_offset + min_words}],
        ]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), min_words, block_words
    )
    assert [
        spans
        for _, spans in collect_sorted_tuples(
            deduplicated_df, "doc_id", "removed_spans"
        )
    ] == expected


def test_anchor_keys_are_sparse_and_not_shared_by_adjacent_blocks():
    keys, row_indices, positions = anchor_keys(
        pa.array(["", "too short", generate_sentence(random.Random(1), 20_000)]),
        13,
        256,
    )
    assert len(set(keys)) == len(keys) < 0.3 * 20_000
    assert set(row_indices) == {2}
    assert set(positions // 2) == set(range(79))
    assert not len(anchor_keys(pa.array(["", "too short"]), 13, 256)[0])


def test_finds_match_spanning_two_factors():
    block = b" a b c d e "
    reference = b" a b c d x c d e "
    assert list(find_long_factors(block, range(0, 11, 2), reference, [0, 1, 2], 3)) == [
        (0, 4),
        (2, 5),
    ]


def test_hash_collision_seed_yields_no_span():
    assert list(
        find_long_factors(b" a b c d ", range(0, 9, 2), b" xa b c d ", [0, 1], 3)
    ) == [(1, 4)]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "p q r p q r"),
        (2, "  Start,\n\np q\tr  end\n"),
        (2, "p q r"),
        (None, "p q r"),
        (3, None),
    ]
    assert collect_sorted_tuples(
        remove_repeated_passages(create_documents_df(spark, rows), min_words=3),
        "doc_id",
        "text",
        "removed_spans",
    ) == [
        (None, "p q r", []),
        (1, "p q r p q r", []),
        (2, "", [{"start": 0, "end": 3}]),
        (2, "  Start,\n\nend\n", [{"start": 1, "end": 4}]),
        (3, "", []),
    ]
