import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex
from tokenizers import Tokenizer

from shelflake.llm.support import tokenizer as tokenizer_module
from shelflake.llm.support.components import EDGE_SCHEMA, connected_components
from shelflake.llm.support.documents import SLICE_BYTES, slice_batches, sanitized_text
from shelflake.llm.support.tiles import (
    assign_tiles,
    compare_in_tiles,
    compute_bucket_sizes,
)
from shelflake.llm.support.tokenizer import SharedTokenizer, resolve_tokenizer_path
from shelflake.llm.support.weak_labels import AccuracyPrior, fit_label_model
from shelflake.llm.support.words import split_terms, split_words
from shelflake.session import using_settings
from tests.llm.corpus import make_edge_case_documents
from tests.support import collect_sorted_tuples

DETERMINISTIC_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def unpack_words(words):
    flat_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.text("ab\0é \t\n\v\f\r\x1c\xa0", max_size=40), min_size=1, max_size=6)
)
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    words = split_words(pa.array(["left out", *texts]).slice(1))
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert unpack_words(words) == expected
    flat_words = [word for text in expected for word in text]
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * position + "b" + "a" * (40 - position) for position in range(41)
    ] + ["a" * size for size in range(1, 42)]
    assert len(set(split_words(pa.array(variants)).hashes())) == len(variants)


def test_terms_ignore_case_and_punctuation():
    terms = split_terms(pa.array(["“ÉTÉ” — l'an 2,000\xa0m²。軽い", ""]))
    assert unpack_words(terms) == [["été", "l", "an", "2", "000", "m", "軽い"], []]


def test_slice_batches_bounds_slice_size_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["a" * 300_000] * 10 + [None, "b" * 3 * SLICE_BYTES, ""]}
    )
    slices = list(slice_batches([batch, batch[:0]]))
    assert pa.concat_batches(slices) == batch
    assert max(batch_slice.num_rows for batch_slice in slices) <= 5


def test_sanitized_text_replaces_invalid_utf8(spark):
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert collect_sorted_tuples(invalid_utf8_df, sanitized_text()) == [
        ("a\N{REPLACEMENT CHARACTER}b",)
    ]


def make_local_tokenizer(name):
    stub_context = SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value))
    return SharedTokenizer(
        SimpleNamespace(sparkContext=stub_context), resolve_tokenizer_path(name)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache_size", [8, 1 << 16])
def test_cached_encoding_matches_reference_tokenizer(monkeypatch, name, cache_size):
    monkeypatch.setattr(tokenizer_module, "_CACHED_WORDS", cache_size)
    monkeypatch.setattr(tokenizer_module, "_CACHED_IDS", cache_size)
    shared_tokenizer = make_local_tokenizer(name)
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(1)
    fragments = [
        *"aAsJ'.,!1 \n\t\x1c\x85\xa0̌é軽",
        "'s",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)
    ]
    for texts in (
        [(text or "")[:2_000] for _, text in make_edge_case_documents()],
        random_texts,
        random_texts,
        [""],
    ):
        ids, counts = shared_tokenizer.encode(pa.array(texts), end_id=7)
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_tiling_skewed_bucket_compares_each_pair_once_with_bounded_tile_size(spark):
    keys_df = spark.range(300).selectExpr(
        "id", "if(id < 200, 0, id div 2) AS key", "id % 4 = 0 AS is_entry"
    )
    keys_df = keys_df.withColumn("is_probe", col("id") % 3 > 0)
    tiled_df = assign_tiles(keys_df, compute_bucket_sizes(keys_df), side=10)

    def generate_pairs(tile):
        entry_ids = [row_id for is_entry, _, row_id in tile if is_entry]
        return [
            (row_id, entry_id, len(tile))
            for _, is_probe, row_id in tile
            if is_probe
            for entry_id in entry_ids
        ]

    pairs = collect_sorted_tuples(
        compare_in_tiles(
            tiled_df, ["id"], generate_pairs, "probe long, entry long, size int"
        ),
        "*",
    )
    rows = keys_df.collect()
    expected = [
        (a.id, b.id)
        for a in rows
        for b in rows
        if a.is_probe and b.is_entry and a.key == b.key
    ]
    assert [row[:2] for row in pairs] == expected
    assert max(size for *_, size in pairs) < 40


def test_connected_components_resolves_chains_and_stars_across_partitions(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (900, leaf) for leaf in range(500, 600)
    ] * 2
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted_tuples(
            connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)),
            "node",
            "root",
        )
    assert actual == [(node, -100) for node in range(-99, 100)] + [
        (node, 500) for node in (*range(501, 600), 900)
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    positive_accuracies = np.array([0.95, 0.9, 0.7, 0.55, 0.2])
    negative_accuracies = np.array([0.9, 0.6, 0.85, 0.5, 0.3])
    true_labels = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        true_labels, positive_accuracies, negative_accuracies
    )
    votes = np.where(is_correct == true_labels, 1, -1) * (rng.random((50_000, 5)) < 0.8)

    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), [AccuracyPrior(0.7, 0.7)] * 5
    )
    assert model.positive_share == pytest.approx(0.7, abs=0.02)
    assert model.on_positives == pytest.approx(positive_accuracies, abs=0.02)
    assert model.on_negatives == pytest.approx(negative_accuracies, abs=0.02)
    model_predictions = model.posterior(votes) > 0.5
    majority_predictions = votes.sum(axis=1) > 0
    assert (
        np.mean(model_predictions == true_labels[:, 0])
        > np.mean(majority_predictions == true_labels[:, 0]) + 0.05
    )
