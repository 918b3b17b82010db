import random

import pytest

from shelflake.llm.quality import classify_quality, fit_quality_model
from shelflake.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    read_rows,
    generate_sentence,
    words,
)
from tests.support import collect_sorted_tuples


def generate_junk_texts(rng):
    """Return one synthetic text for each type of low-quality content."""
    return [
        " ".join(f"{word.upper()}!!" for word in words(rng, 80)),
        " ".join(word + rng.choice("#$%&*") * 3 for word in words(rng, 80)),
        " | ".join(words(rng, 80)),
        f"{words(rng, 1)[0]} " * 80,
        " ".join(str(rng.getrandbits(20)) for _ in range(80)),
    ]


def test_model_fitted_without_labels_matches_held_out_labels(spark, samples):
    documents_df = read_table(spark, samples, "documents")
    labels = dict(read_rows(samples, "labels", ["doc_id", "quality"]))
    model = fit_quality_model(
        documents_df.filter(~documents_df.doc_id.isin(*labels)), max_examples=300
    )
    predictions = dict(
        collect_sorted_tuples(classify_quality(documents_df, model), "doc_id", "keep")
    )
    for label in (0, 1):
        doc_ids = [doc_id for doc_id, quality in labels.items() if quality == label]
        assert (
            sum(predictions[doc_id] == label for doc_id in doc_ids)
            >= 0.98 * len(doc_ids)
            > 0
        )
    assert 0.75 < model.label_models["document"].positive_share < 0.95


def test_query_scores_every_row(spark, mixed_corpus):
    scores = collect_sorted_tuples(
        quality_scores(spark, mixed_corpus), "quality_score", "keep"
    )
    assert len(scores) == len(read_rows(mixed_corpus))
    assert all(0 <= score <= 1 and keep == (score >= 0.5) for score, keep in scores)


@pytest.mark.parametrize(
    ("good_texts", "junk_sets"), [(1_000, 0), (1_000, 1), (100, 60), (3, 1)]
)
def test_keeps_prose_and_rejects_junk_regardless_of_class_balance(
    spark, good_texts, junk_sets
):
    rng = random.Random(1)
    prose = [
        generate_prose(rng) if i % 10 else generate_sentence(rng, 4)
        for i in range(good_texts)
    ]
    junk = [text for _ in range(junk_sets) for text in generate_junk_texts(rng)]
    predictions = collect_sorted_tuples(
        classify_quality(create_documents_df(spark, list(enumerate(prose + junk)))),
        "doc_id",
        "keep",
    )
    assert [keep for _, keep in predictions] == [True] * len(prose) + [False] * len(
        junk
    )


def test_edge_case_scores_are_independent_of_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        collect_sorted_tuples(
            classify_quality(
                create_documents_df(spark, make_edge_case_documents(), num_partitions)
            ),
            "doc_id",
            "text",
            "quality_score",
            "keep",
        )
        for num_partitions in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert len(single_partition_rows) == len(make_edge_case_documents())
    assert {
        score for _, text, score, _ in single_partition_rows if not (text or "").strip()
    } == {0.0}
    assert {doc_id for doc_id, _, _, keep in single_partition_rows if keep} & {
        6,
        8,
        10,
        11,
    } == {6, 8}
