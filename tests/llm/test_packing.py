import random
import zlib
from collections import Counter
from dataclasses import astuple
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from shelflake.llm.packing import (
    SequenceLimits,
    Piece,
    split_to_fit,
    fill_sequences,
    pack_documents,
    pack_examples,
)
from shelflake.llm.queries import packed_sequences, read_table
from shelflake.llm.support.tokenizer import resolve_tokenizer_path
from tests.brute_force.values import group_rows
from tests.llm.corpus import create_documents_df, make_edge_case_documents, read_rows
from tests.support import collect_rows


def example(length, loss_tokens=None):
    return Piece(
        0, length, 0, np.arange(length), length if loss_tokens is None else loss_tokens
    )


def validate_and_get_fill_rate(pieces, limits):
    """Assert that every sequence is contiguous and within its limits, and return the fraction of token capacity used."""
    sequences = group_rows(
        sorted(pieces, key=lambda piece: piece["offset"]), "sequence_id"
    ).values()
    for sequence in sequences:
        *offsets, end = accumulate((piece["length"] for piece in sequence), initial=0)
        assert [piece["offset"] for piece in sequence] == offsets
        usage = end, len(sequence), sum(piece["loss_tokens"] for piece in sequence)
        assert np.all(np.array(usage) <= astuple(limits))
    return sum(piece["length"] for piece in pieces) / limits.tokens / len(sequences)


def test_packs_each_sample_token_once_with_minimal_padding(spark, samples, token_ids):
    pieces = collect_rows(packed_sequences(spark, samples))
    assert validate_and_get_fill_rate(pieces, SequenceLimits()) > 0.99
    pieces_by_doc = group_rows(
        sorted(pieces, key=lambda piece: piece["start"]), "doc_id"
    )
    for doc_id, text in read_rows(samples):
        ids = np.array([*token_ids(text), 1], "<u4")
        position = 0
        for piece in pieces_by_doc[doc_id,]:
            checksum = zlib.crc32(ids[position : position + piece["length"]])
            assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (
                position,
                len(ids),
                checksum,
            )
            position += piece["length"]
        assert position == len(ids)


def test_packs_all_edge_case_documents(spark, token_ids):
    pieces = collect_rows(
        pack_documents(
            create_documents_df(spark, make_edge_case_documents()),
            resolve_tokenizer_path(),
            end_id=1,
        )
    )
    assert validate_and_get_fill_rate(pieces, SequenceLimits()) > 0.95
    token_counts = Counter(
        (row["doc_id"], token)
        for row in pieces
        for token in np.frombuffer(row["ids"], "<u4").tolist()
    )
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text in make_edge_case_documents()
        for token in [*token_ids(text), 1]
    )


def test_instruction_packing_respects_token_segment_and_loss_limits(
    spark, samples, token_ids
):
    turns_df = read_table(spark, samples, "conversations")
    prompts_df = turns_df.select(
        "conv_id", (col("turn") + 1).alias("turn"), col("text").alias("prompt")
    )
    examples_df = turns_df.filter("role = 'assistant'").join(
        prompts_df, ["conv_id", "turn"], "left"
    )
    examples_df = examples_df.withColumn("doc_id", xxhash64("conv_id", "turn"))
    limits = SequenceLimits(tokens=512, segments=5, loss_tokens=320)

    pieces = collect_rows(
        pack_examples(
            examples_df, resolve_tokenizer_path(), 1, limits, prompt_column="prompt"
        )
    )
    assert validate_and_get_fill_rate(pieces, limits) > 0.7
    pieces_by_doc = group_rows(
        sorted(pieces, key=lambda piece: piece["start"]), "doc_id"
    )
    for row in collect_rows(examples_df):
        prompt, answer, doc_pieces = (
            token_ids(row["prompt"]),
            [*token_ids(row["text"]), 1],
            pieces_by_doc[row["doc_id"],],
        )
        assert (
            np.frombuffer(
                b"".join(piece["ids"] for piece in doc_pieces), "<u4"
            ).tolist()
            == prompt + answer
        )
        assert sum(piece["loss_tokens"] for piece in doc_pieces) == len(answer)
        assert (len(doc_pieces) == 1) == (
            len(prompt + answer) <= 512 and len(answer) <= 320
        )


def test_greedily_selects_fitting_piece_with_largest_dot_product():
    rng = random.Random(1)
    capacity = np.array([100, 4, 50])
    pool = [
        example(length, rng.randint(0, min(length, 50)))
        for length in rng.choices(range(1, 90), k=200)
    ]
    pending_demands = [piece.demand() for piece in pool]
    for sequence in fill_sequences(pool, SequenceLimits(*capacity)):
        remaining = capacity
        for piece in sequence:
            scores = {
                demand: demand / capacity @ (remaining / capacity)
                for demand in pending_demands
                if np.all(demand <= remaining)
            }
            assert scores[piece.demand()] == pytest.approx(max(scores.values()))
            pending_demands.remove(piece.demand())
            remaining = remaining - piece.demand()
        assert not any(np.all(demand <= remaining) for demand in pending_demands)
    assert not pending_demands


def test_long_prompts_are_paired_with_long_answers():
    sequences = fill_sequences(
        [example(50, 5)] * 10 + [example(50, 45)] * 10, SequenceLimits(100, 8, 50)
    )
    assert [
        sorted(piece.loss_tokens for piece in sequence) for sequence in sequences
    ] == [[5, 45]] * 10


@pytest.mark.parametrize(("max_gap", "sequences"), [(None, 100), (2, 52)])
def test_splits_examples_to_fill_gaps_only_when_max_gap_is_set(max_gap, sequences):
    packed = list(
        fill_sequences([example(51)] * 100, SequenceLimits(100, 8, 100), max_gap)
    )
    assert sum(len(piece.ids) for sequence in packed for piece in sequence) == 5_100
    assert sequences - 1 <= len(packed) <= sequences


def test_splits_oversized_example_at_first_limit_reached():
    pieces = split_to_fit(example(250, 120), SequenceLimits(100, 1, 50))
    assert [(piece.start, *piece.demand()) for piece in pieces] == [
        (0, 100, 1, 0),
        (100, 80, 1, 50),
        (180, 50, 1, 50),
        (230, 20, 1, 20),
    ]


def test_breaks_ties_by_input_order():
    pool = [Piece(doc_id, 4, 0, np.zeros(4), 2) for doc_id in range(7)]
    sequences = fill_sequences(
        pool, SequenceLimits(tokens=12, segments=8, loss_tokens=12)
    )
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        [0, 1, 2],
        [3, 4, 5],
        [6],
    ]
