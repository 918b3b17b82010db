import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelflake.llm.queries import simhash_groups
from shelflake.llm.simhash import drop_near_duplicates, build_hamming_edges
from tests.llm.corpus import create_documents_df, generate_prose, read_rows
from tests.support import assert_same_rows, collect_sorted_tuples


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force_pairwise_comparison(spark, mixed_corpus):
    rows = [(doc_id, fingerprint(text)) for doc_id, text in read_rows(mixed_corpus)]
    distinct_fingerprints = {value for _, value in rows}
    component_by_fingerprint = components(
        distinct_fingerprints, find_near_pairs(distinct_fingerprints, 3)
    )
    assert max(map(len, component_by_fingerprint.values())) > 1

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in component_by_fingerprint[value] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": get_min_doc_id(value),
        }
        for doc_id, value in rows
    ]
    assert_same_rows(simhash_groups(spark, mixed_corpus), expected)


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_hamming_edges_preserve_components_for_random_walks_and_skewed_buckets(
    spark, distance
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(15):
            fingerprints.add(
                value := value
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), distance + rng.randint(0, 1))
                )
            )
    fingerprints |= {rng.getrandbits(16) << 20 for _ in range(200)}
    fingerprints = [value - 2**63 for value in fingerprints]

    edges_df = build_hamming_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        distance,
        tile_side=8,
    )
    assert components(
        fingerprints, collect_sorted_tuples(edges_df, "node", "root")
    ) == components(fingerprints, find_near_pairs(fingerprints, distance))


def test_keeps_exactly_one_row_per_near_duplicate_group(spark):
    base_text, other_text, null_id_text = (
        generate_prose(random.Random(seed), lines=80) for seed in range(3)
    )
    rows = [
        (5, base_text),
        (3, f"{base_text} more"),
        (3, f"{base_text} more"),
        (None, base_text),
        (9, other_text),
        (9, f"{other_text} "),
        (9, "two"),
    ]
    documents_df = create_documents_df(
        spark, [*rows, (None, null_id_text), (None, null_id_text), (7, None), (8, " ")]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, 3, 7, 9, 9]
