import zlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shelflake.errors import InvalidRequestError
from shelflake.llm.queries import read_table, token_file_contents
from shelflake.llm.support.huffman import CanonicalHuffmanCode, code_lengths
from shelflake.llm.support.tokenizer import resolve_tokenizer_path
from shelflake.llm.token_files import read_token_files, write_token_files
from shelflake.session import using_settings
from tests.llm.corpus import create_documents_df, read_rows
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 4, 8, 16], [5, 5, 5, 5, 5], [1, 1, 1, 90, 100, 7], [3, 9]]
)
@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    valid_lengths = [
        candidate
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    ]
    lengths = code_lengths(np.array(counts), max_bits)
    assert tuple(lengths) in valid_lengths
    assert lengths @ counts == (np.array(valid_lengths) @ counts).min()


def test_code_lengths_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(InvalidRequestError):
        code_lengths(np.ones(9, np.int64), 3)


def test_codes_are_canonical():
    payload, checkpoints = CanonicalHuffmanCode(np.array([3, 0, 1, 3, 2])).encode(
        np.array([2, 4, 0, 3]), interval=2
    )
    assert (payload, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0000000]),
        [0, 3],
    )


@pytest.mark.parametrize(
    ("symbols", "max_bits", "interval"),
    [(1, 18, 5), (2, 1, 64), (40, 24, 7), (40, 6, 1)],
)
def test_symbols_round_trip_from_any_checkpoint(symbols, max_bits, interval):
    code = CanonicalHuffmanCode(code_lengths(2 ** np.arange(symbols), max_bits))
    message = np.random.default_rng(1).integers(symbols, size=1_001)
    payload, checkpoints = code.encode(message, interval)
    for checkpoint_index in (0, len(checkpoints) // 2, len(checkpoints) - 1):
        expected = message[checkpoint_index * interval :]
        assert np.array_equal(
            code.decode(payload, checkpoints[checkpoint_index:], interval)[
                : len(expected)
            ],
            expected,
        )


def test_documents_round_trip_in_doc_id_order(spark, mixed_corpus, token_ids):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted_tuples(
            token_file_contents(spark, mixed_corpus),
            "start",
            "doc_id",
            "n_tokens",
            "ids_crc32",
        )
    starts, doc_ids, lengths, _ = zip(*actual)
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    expected = [
        (doc_id, np.array([*token_ids(text), 2], "<u4"))
        for doc_id, text in read_rows(mixed_corpus)
    ]
    assert Counter(row[1:] for row in actual) == Counter(
        (doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in expected
    )


def test_files_are_sorted_compress_near_entropy_and_support_range_reads(
    spark, samples, tmp_path
):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            read_table(spark, samples, "documents"),
            str(tmp_path),
            resolve_tokenizer_path(),
            end_id=70_000,
        )
    all_rows = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "ids"
    )

    files = sorted(tmp_path.glob("blocks/*/*.parquet"))
    blocks = [
        block for path in files for block in pq.ParquetFile(path).read().to_pylist()
    ]
    assert len(files) > 1
    assert [doc_id for block in blocks for doc_id in block["doc_ids"]] == sorted(
        row[2] for row in all_rows
    )
    counts = np.unique_counts(
        np.frombuffer(b"".join(row[3] for row in all_rows), "<u4")
    ).counts
    assert 8 * sum(len(block["payload"]) for block in blocks) < 1.01 * counts @ np.log2(
        counts.sum() / counts
    )

    doc_boundary = all_rows[500][0]
    for start, end in (
        (doc_boundary, doc_boundary + 1),
        (doc_boundary - 1, doc_boundary),
        (1_234, 300_000),
        (doc_boundary + 1, doc_boundary + 1),
    ):
        expected = [
            row for row in all_rows if max(row[0], start) < min(row[0] + row[1], end)
        ]
        range_df = read_token_files(spark, str(tmp_path), start, end)
        assert (
            collect_sorted_tuples(range_df, "start", "n_tokens", "doc_id", "ids")
            == expected
        )


def test_write_does_not_overwrite_existing_corpus(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, [(1, None)]),
        str(tmp_path),
        resolve_tokenizer_path(),
        end_id=2,
    )
    with pytest.raises(AnalysisException):
        write_token_files(
            create_documents_df(spark, [(2, "other")]),
            str(tmp_path),
            resolve_tokenizer_path(),
            end_id=2,
        )
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path)), "*") == [
        (1, 0, 1, bytes([2, 0, 0, 0]))
    ]
