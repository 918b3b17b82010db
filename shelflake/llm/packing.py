"""Pack examples into training sequences using vector bin packing with the dot-product heuristic.

A sequence has three limits: total tokens, segments, and tokens that contribute to the loss. It is filled greedily,
always with the piece whose demand vector best aligns with the remaining capacity (Panigrahy et al., "Heuristics for
Vector Bin Packing", 2011). This mixes long prompts with long answers, so no limit is reached far ahead of the others.
A pool of a thousand pieces packs nearly as well as a whole corpus, so each task packs its own partition one pool at a
time, without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelflake.llm.support.documents import (
    document_id,
    slice_batches,
    require,
    sanitized_text,
)
from shelflake.llm.support.tokenizer import SharedTokenizer
from shelflake.workspace import stage

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PACKED_SCHEMA = pa.schema(
    {**dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()), "ids": pa.binary()}
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        require(min(astuple(self)) >= 1, "Every limit of a sequence must be at least 1")


class Piece(NamedTuple):
    """A contiguous slice of one example's token ids, of which the last ``loss_tokens`` contribute to the loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    loss_tokens: int

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, self.loss_tokens

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        tail_loss_tokens = min(self.loss_tokens, len(self.ids) - length)
        return (
            self._replace(
                ids=self.ids[:length], loss_tokens=self.loss_tokens - tail_loss_tokens
            ),
            self._replace(
                start=self.start + length,
                ids=self.ids[length:],
                loss_tokens=tail_loss_tokens,
            ),
        )


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    max_gap: int | None = None,
    pool_size: int = 1024,
) -> DataFrame:
    """Tokenize and pack examples. Each consists of its prompt (masked from the loss), its ``text`` and ``end_id``.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the example's ``doc_tokens``, the number
    of trailing ``loss_tokens``, its ``offset`` in the sequence ``sequence_id``, and its ``ids`` as little-endian
    32-bit integers. An example is split if it exceeds a limit by itself. If ``max_gap`` is set, an example is also
    split to fill a sequence that would otherwise have more padding than that.

    Every row is packed, including duplicates and rows without an id, and an empty text yields only ``end_id``. Ties
    go to the earlier piece. The result is materialized, so the sequences are stable across reads.
    """
    require(
        pool_size >= 1 and (max_gap or 0) >= 0,
        "The pool must not be empty, nor the gap negative",
    )
    tokenizer = SharedTokenizer(examples.sparkSession, tokenizer_path)

    def encode(texts: pa.Array, eos_id: int | None) -> list[np.ndarray]:
        ids, counts = tokenizer.encode(texts, eos_id)
        return np.split(ids, np.cumsum(counts)[:-1])

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[Piece]:
        answers = encode(batch["text"], end_id)
        encoded_examples = (
            map(np.append, encode(batch["prompt"], None), answers)
            if prompt_column
            else answers
        )
        for doc_id, ids, answer in zip(
            batch["doc_id"].to_pylist(), encoded_examples, answers
        ):
            yield from split_to_fit(
                Piece(doc_id, len(ids), 0, ids, len(answer)), limits
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in batched(
            (piece for batch in slice_batches(batches) for piece in iter_pieces(batch)),
            pool_size,
        ):
            sequences = list(fill_sequences(pool, limits, max_gap))
            yield _to_record_batch(enumerate(sequences, next_id))
            next_id += len(sequences)

    prompt_cols = (
        [sanitized_text(prompt_column).alias("prompt")] if prompt_column else []
    )
    texts_df = examples.select(
        document_id(), sanitized_text().alias("text"), *prompt_cols
    )
    return stage(
        texts_df.mapInArrow(pack_partition, from_arrow_schema(_PACKED_SCHEMA)),
        "sequences",
    )


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Pack plain text with loss on every token, splitting documents to fill gaps larger than 1/64 of a sequence."""
    limits = SequenceLimits(
        tokens=sequence_length,
        segments=max(sequence_length // 16, 1),
        loss_tokens=sequence_length,
    )
    return pack_examples(
        documents, tokenizer_path, end_id, limits, max_gap=sequence_length // 64
    )


def split_to_fit(piece: Piece, limits: SequenceLimits) -> Iterator[Piece]:
    """Split an example into the fewest pieces that each fit in an empty sequence."""
    while (
        length := min(
            limits.tokens, len(piece.ids) - piece.loss_tokens + limits.loss_tokens
        )
    ) < len(piece.ids):
        head, piece = piece.cut(length)
        yield head
    yield piece


def fill_sequences(
    pool: Sequence[Piece], limits: SequenceLimits, max_gap: int | None = None
) -> Iterator[list[Piece]]:
    """Pack all pieces of a pool into sequences. Demands and remaining capacity are both normalized by their limit."""
    pending = dict(enumerate(pool))
    capacity = np.array(astuple(limits), np.float64)
    demands = np.array([piece.demand() for piece in pool], np.float64).T.copy()
    while pending:
        remaining, sequence = capacity.copy(), []
        while pending and remaining[0] and remaining[1]:
            tokens, is_pending, loss_tokens = demands
            max_lengths = np.minimum(remaining[0], tokens - loss_tokens + remaining[2])
            scores = (remaining / capacity**2) @ demands * (tokens <= max_lengths)
            if scores[best := scores.argmax()] > 0:
                piece, demands[:, best] = pending.pop(best), 0
            elif (
                max_gap is not None
                and (max_lengths := max_lengths * is_pending)[
                    best := max_lengths.argmax()
                ]
                > max_gap
            ):
                piece, pending[best] = pending[best].cut(int(max_lengths[best]))
                demands[:, best] = pending[best].demand()
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand()
        yield sequence


def _to_record_batch(sequences: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, sequence in sequences:
        offset = 0
        for doc_id, doc_tokens, start, ids, loss_tokens in sequence:
            payload = ids.astype("<u4", copy=False).tobytes()
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    loss_tokens,
                    doc_tokens,
                    sequence_id,
                    offset,
                    payload,
                )
            )
            offset += len(ids)
    return pa.record_batch(list(zip(*rows)), schema=_PACKED_SCHEMA)
