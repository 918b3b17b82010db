import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, avg, col, concat, lit, reverse, split

from shelflake.llm.imatch import (
    signatures_to_hex,
    build_lexicon,
    likeness,
    with_signatures,
)
from shelflake.llm.queries import read_table
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tests.support import collect_rows, collect_sorted_tuples


def test_first_signatures_match_iff_terms_in_idf_range_match(spark):
    rng = random.Random(1)
    vocabulary = ["The", "of,", "red", "Blue", "green.", "grey", "pink"]
    weights = [20, 20, 2, 2, 2, 2, 2]
    texts = [
        " ".join([*rng.choices(vocabulary, weights, k=12), f"typo{i}"])
        for i in range(200)
    ]
    term_sets = [set(re.findall(r"\w+", text.lower())) for text in texts]
    lexicon_terms = {
        term
        for term, count in Counter(
            term for doc_terms in term_sets for term in doc_terms
        ).items()
        if 2 <= count <= 150
    }
    assert len(lexicon_terms) == 5

    documents_df = create_documents_df(spark, list(enumerate(texts)))
    lexicon = build_lexicon(documents_df, math.log(200 / 150), math.log(200 / 2))
    signatures = [
        row[1]
        for row in collect_sorted_tuples(
            with_signatures(documents_df, lexicon), "doc_id", "signatures"
        )
    ]
    dedup_keys = [
        frozenset(doc_terms & lexicon_terms) or text
        for doc_terms, text in zip(term_sets, texts)
    ]
    first_signatures = [doc_signatures[0] for doc_signatures in signatures]
    assert (
        len(set(zip(dedup_keys, map(tuple, signatures))))
        == len(set(dedup_keys))
        == len(set(first_signatures))
        < 60
    )


def test_similarity_decreases_as_text_is_edited(spark, samples):
    documents_df = read_table(spark, samples, "documents").filter(
        "n_chars BETWEEN 1000 AND 5000"
    )
    variants = {
        "same": col("text"),
        "shuffled": concat(
            array_join(reverse(split("text", " ")), "\n"), lit(" the unheardof")
        ),
        "trimmed": F.left("text", col("n_chars") * 0.95),
        "halved": F.left("text", col("n_chars") * 0.5),
        "unrelated": lit(documents_df.first().text),
    }
    lexicon = build_lexicon(read_table(spark, samples, "documents"))
    signatures_df = with_signatures(
        documents_df.withColumns(variants), lexicon, {name: name for name in variants}
    )
    mean_similarities = signatures_df.agg(
        *(avg(likeness(col("same"), col(name))) for name in variants)
    ).first()
    same, shuffled, trimmed, halved, unrelated = mean_similarities
    assert 1 == same == shuffled > trimmed > 0.6 > halved > 0.15 > 0.02 > unrelated


def test_broadcast_and_joined_lexicons_give_same_signatures_for_edge_cases(spark):
    documents_df = create_documents_df(spark, make_edge_case_documents())
    broadcast_lexicon, joined_lexicon = (
        build_lexicon(documents_df, 0, 9, max_broadcast_terms=limit)
        for limit in (10**6, 10)
    )
    assert (broadcast_lexicon.shared is None, joined_lexicon.shared is None) == (
        False,
        True,
    )
    signatures_df = with_signatures(documents_df, broadcast_lexicon)
    rows = collect_sorted_tuples(signatures_df, "doc_id", "text", "signatures")
    assert rows == collect_sorted_tuples(
        with_signatures(documents_df, joined_lexicon), "doc_id", "text", "signatures"
    )
    assert len(rows) == len(make_edge_case_documents())
    assert len({(text or "", *signatures) for _, text, signatures in rows}) == len(
        {text or "" for _, text, _ in rows}
    )
    assert set(
        collect_sorted_tuples(
            signatures_df, likeness(col("signatures"), col("signatures"))
        )
    ) == {(1.0,)}


def test_similarity_ignores_lexicon_subsets_empty_in_both_texts(spark):
    left = lit([5, 0, 0, -1, 7])
    right = lit([5, 0, 3, -1, 8])
    (row,) = collect_rows(
        spark.range(1).select(
            likeness(left, right).alias("likeness"),
            signatures_to_hex(left).alias("text"),
        )
    )
    assert row == {"likeness": 0.5, "text": "000000050000000000000000ffffffff00000007"}
