"""Sequence packing: pack documents into training sequences of fixed capacity and balanced compute cost.

With per-document attention masking, a sequence of one long document costs more than one of many short documents,
and a training step waits for its slowest sequence. Pieces (document chunks) are therefore assigned longest first,
each to the lowest-cost sequence with enough space. Pieces are hash-partitioned into small pools, which are packed
independently.
"""

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namewatch.functions.numbers import null_to_zero, total
from namewatch.llm.batches import (
    map_batches,
    map_groups,
    lengths_to_offsets,
    split_bytes,
)
from namewatch.llm.bpe import encode_token_stream
from namewatch.llm.documents import valid_utf8_text
from namewatch.llm.transducer import END_ID, Vocabulary

# Pools with more than PART_TOKENS tokens are packed in parts to bound task memory.
POOL_DOCUMENTS = 2048
PART_TOKENS = 8 * 2**20

_CUT = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_PLACED = f"{_CUT}, sequence_id bigint, offset bigint, cost double"
_TOKEN = np.dtype("<u4")


def attention_cost(length: int | np.ndarray, hidden_size: int) -> float | np.ndarray:
    """Estimate a piece's compute cost in tokens: a layer takes 24 h^2 operations per token and 4 h per token pair."""
    return length + length * length / (6 * hidden_size)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    separator: int,
    capacity: int = 2048,
    hidden_size: int = 1024,
    min_split_length: int = 16,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per piece: (doc_id, start, length, doc_tokens, ids, sequence_id, offset, cost).

    Each document is encoded as its token ids followed by `separator`, and each token belongs to exactly one piece.
    `ids` stores them as little-endian 32-bit integers. The pieces of a sequence are contiguous from offset 0.
    Sequence ids are unique but not consecutive. If document ids are unique, the result is independent of row order
    and partitioning.

    A document is split where it exceeds `capacity`. If it fits in no sequence, it is also split to fill gaps of at
    least `min_split_length` tokens, so nearly every sequence has less padding than that. Set `min_split_length` to
    `capacity` to keep short documents whole instead.

    A null or empty text is encoded as just the separator. Every row counts as a document, including duplicates and
    rows with a null id. Length ties are broken by hash. Other columns are ignored; empty input gives empty output.
    """
    if capacity < 1 or min_split_length < 1:
        raise ValueError("capacity and min_cut must be positive")
    # Use the smallest dtype that fits the token ids to reduce shuffle size.
    shuffle_dtype = np.min_scalar_type(
        max(vocabulary.size - 1, separator)
    ).newbyteorder("<")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stream = encode_token_stream(batch["text"], vocabulary)
            doc_offsets = np.append(0, np.flatnonzero(stream == END_ID) + 1)
            ids = np.where(stream == END_ID, separator, stream).astype(shuffle_dtype)
            yield _split_to_capacity(batch["doc_id"], ids, doc_offsets, capacity)

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for part in _parts(batches):
            placements = balance_sequences(
                part["length"].to_pylist(), capacity, hidden_size, min_split_length
            )
            yield _apply_placements(
                part,
                shuffle_dtype,
                placements,
                (part["pool"][0].as_py() << 32) + num_sequences,
                hidden_size,
            )
            num_sequences += 1 + max(sequence for _, _, _, sequence, _ in placements)

    num_docs, max_rows_per_id = (
        docs.groupBy("doc_id")
        .count()
        .agg(total("count"), null_to_zero(F.max("count")))
        .first()
    )
    # Duplicate rows hash to the same pool. Salt with the input partition id if they could overfill it.
    salt = F.spark_partition_id() if max_rows_per_id > POOL_DOCUMENTS else F.lit(None)
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    hashed_pieces = map_batches(texts, tokenize_and_split, _CUT).withColumn(
        "deal", F.xxhash64("doc_id", "start", "doc_tokens", "ids", salt)
    )
    pool = F.pmod("deal", max(ceil(num_docs / POOL_DOCUMENTS), 1))
    return map_groups(
        hashed_pieces.withColumn("pool", pool), "pool", ["deal"], pack_pool, _PLACED
    )


def assemble_sequences(
    pieces: DataFrame, padding: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence: (sequence_id, ids, doc_ids, lengths, cost).

    `lengths` defines the attention mask. `ids` is padded to `capacity` with the token id `padding`, unless its
    length is already a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"),
        F.sum("length").alias("used"),
        F.sum("cost").alias("cost"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("used") == 1, F.col("used")).otherwise(capacity)
        * _TOKEN.itemsize
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            ids, padded_length.cast("int"), F.lit(np.array(padding, _TOKEN).tobytes())
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        "cost",
    )


def balance_sequences(
    lengths: list[int], capacity: int, hidden_size: int, min_split_length: int
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack pieces into cost-balanced sequences and return (piece, start, length, sequence, offset) tuples.

    Starts with the fewest sequences that could hold all tokens. A piece that fits in none is deferred until all
    others are placed, then split to fill the largest gaps. A new sequence is added when the remainder does not fit
    and every gap is smaller than `min_split_length`.
    """
    cost_heap = [
        (0.0, sequence, capacity) for sequence in range(ceil(sum(lengths) / capacity))
    ]
    too_full_heap: list[tuple[int, int, float]] = []
    placements, deferred = [], []
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        length = lengths[piece]
        while too_full_heap and -too_full_heap[0][0] >= length:
            neg_free_space, sequence, cost = heappop(too_full_heap)
            heappush(cost_heap, (cost, sequence, -neg_free_space))
        while cost_heap:
            cost, sequence, free_space = heappop(cost_heap)
            if free_space >= length:
                placements.append((piece, 0, length, sequence, capacity - free_space))
                heappush(
                    cost_heap,
                    (
                        cost + attention_cost(length, hidden_size),
                        sequence,
                        free_space - length,
                    ),
                )
                break
            heappush(too_full_heap, (-free_space, sequence, cost))
        else:
            deferred.append(piece)

    gaps = [(neg_free_space, sequence) for neg_free_space, sequence, _ in too_full_heap]
    gaps = sorted(
        gaps + [(-free_space, sequence) for _, sequence, free_space in cost_heap]
    )
    for piece in deferred:
        start = 0
        while remaining := lengths[piece] - start:
            if -gaps[0][0] < min(remaining, min_split_length):
                heappush(gaps, (-capacity, len(gaps)))
            neg_free_space, sequence = heappop(gaps)
            length = min(-neg_free_space, remaining)
            placements.append(
                (piece, start, length, sequence, capacity + neg_free_space)
            )
            heappush(gaps, (neg_free_space + length, sequence))
            start += length
    return placements


def _split_to_capacity(
    doc_ids: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(doc_offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    start = (
        np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
    ) * capacity
    piece_offsets = np.append(doc_offsets[doc_index] + start, len(ids))
    columns = {
        "doc_id": doc_ids.take(doc_index),
        "start": start,
        "length": np.diff(piece_offsets),
    }
    return pa.record_batch(
        {
            **columns,
            "doc_tokens": doc_lengths[doc_index],
            "ids": split_bytes(ids, piece_offsets),
        }
    )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a pool wherever its cumulative token count crosses a multiple of `PART_TOKENS`."""
    buffered, num_tokens = [], 0
    for batch in batches:
        cumulative_tokens = num_tokens + lengths_to_offsets(batch["length"].to_numpy())
        start = 0
        for end in np.flatnonzero(np.diff(cumulative_tokens // PART_TOKENS)) + 1:
            yield pa.concat_batches([*buffered, batch[start:end]])
            buffered, start = [], end
        buffered = [*buffered, batch[start:]]
        num_tokens = cumulative_tokens[-1]
    if any(map(len, buffered)):
        yield pa.concat_batches(buffered)


def _apply_placements(
    part: pa.RecordBatch,
    shuffle_dtype: np.dtype,
    placements: list[tuple],
    first_sequence_id: int,
    hidden_size: int,
) -> pa.RecordBatch:
    placements = sorted(placements, key=lambda placement: placement[3:])
    ids = [np.frombuffer(buffer, shuffle_dtype) for buffer in part["ids"].to_pylist()]
    output_ids = np.concatenate(
        [ids[piece][start : start + length] for piece, start, length, *_ in placements],
        dtype=_TOKEN,
    )
    piece, start, length, sequence, offset = np.array(placements).T
    return pa.record_batch(
        {
            "doc_id": part["doc_id"].take(piece),
            "start": part["start"].to_numpy()[piece] + start,
            "length": length,
            "doc_tokens": part["doc_tokens"].take(piece),
            "ids": split_bytes(output_ids, lengths_to_offsets(length)),
            "sequence_id": first_sequence_id + sequence,
            "offset": offset,
            "cost": attention_cost(length, hidden_size),
        }
    )
