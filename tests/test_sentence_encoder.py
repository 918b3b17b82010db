import numpy as np
import pytest

from shelflake.embedders import EmbeddingService, SentenceEncoder
from shelflake.operators.embedding import embed_texts
from tests.support import collect_sorted_tuples

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

WORDS = ["[UNK]", "[CLS]", "road", "trail"]


def encode_protobuf_message(fields):
    """Encode (field number, value) pairs as a protobuf message. Supports only small integers and short byte strings."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += bytes([field_number << 3, value])
        else:
            encoded += (
                bytes(
                    [field_number << 3 | 2, len(value) % 128 + 128, len(value) // 128]
                )
                + value
            )
    return encoded


def build_one_hot_model():
    """Build a serialized stub ONNX model that one-hot encodes each token."""
    float32, int64 = 1, 7
    weights = np.eye(len(WORDS), dtype="<f4")
    embedding_table = encode_protobuf_message(
        [
            (1, len(WORDS)),
            (1, len(WORDS)),
            (2, float32),
            (8, b"table"),
            (9, weights.tobytes()),
        ]
    )
    gather_node = encode_protobuf_message(
        [(1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")]
    )

    def encode_value_info(name, element_type):
        return encode_protobuf_message(
            [
                (1, name),
                (
                    2,
                    encode_protobuf_message(
                        [(1, encode_protobuf_message([(1, element_type)]))]
                    ),
                ),
            ]
        )

    graph_fields = [
        (1, gather_node),
        (2, b"g"),
        (5, embedding_table),
        (11, encode_value_info(b"input_ids", int64)),
        (12, encode_value_info(b"tokens", float32)),
    ]
    return encode_protobuf_message(
        [
            (1, 8),
            (7, encode_protobuf_message(graph_fields)),
            (8, encode_protobuf_message([(2, 13)])),
        ]
    )


@pytest.fixture
def encoder(tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(dict(zip(WORDS, range(4))), "[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_one_hot_model())
    return SentenceEncoder(str(tmp_path), max_tokens=3, windows_per_run=2)


def test_pooling_includes_all_windows_and_ignores_padding(encoder):
    token_counts = np.array([[0, 1, 0, 0], [0, 3, 4, 1], [1, 1, 0, 1]])
    vectors = encoder(["", "road road road road trail", "muddy trail"])
    assert vectors == pytest.approx(
        token_counts / np.linalg.norm(token_counts, axis=1, keepdims=True)
    )


def test_initialized_encoder_can_be_serialized_to_executors(spark, encoder):
    expected = np.round(encoder(["road"])[0], 6).tolist()
    texts_df = spark.createDataFrame([("road",)], "embed_text string")
    assert collect_sorted_tuples(
        embed_texts(texts_df, EmbeddingService(encoder)), "embedding"
    ) == [(expected,)]
