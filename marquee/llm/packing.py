"""Pack documents into training sequences in Hilbert curve order, so that each sequence holds related texts.

Each document's bag of token ids is randomly projected to a few dimensions and mapped to a Hilbert key. Documents are
range-partitioned and sorted by that key, concatenated, and split every `length` tokens. Each partition is given its
global token offset, so every sequence except the last is full. A mix may repeat a document; its copies are assigned
to later passes over the curve so that they do not share a sequence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from marquee.llm.batches import (
    map_in_arrow,
    lengths_to_offsets,
    pack_binary,
    run_offsets,
    rebatch_by_size,
    segment_sums,
    unpack_binary,
)
from marquee.llm.expressions import column, text_or_empty
from marquee.llm.scratch import materialize_to_scratch
from marquee.llm.vocabulary import (
    WordEncoder,
    read_tokenizer,
    require_byte_level,
    task_encoder,
)
from marquee.llm.words import splitmix64
from marquee.session import shuffle_partitions

DIMENSIONS = 4
BITS = 9
CURVE_PASSES = 8
# Bits of the id hash appended to the curve key as a salt, so that a dense cell can be split across partitions.
_SALT_BITS = 16
# Partitions are balanced by token count: a document gets one unit of weight per this many tokens.
_TOKENS_PER_WEIGHT = 512
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long,"
    " token_ids binary"
)


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `bits`-bit coordinates, using Skilling's transform (2004)."""
    axes = list(coordinates.astype(np.int64).T)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def _build_projection_matrix(vocab_size: int) -> np.ndarray:
    """Build a hash-derived weight per dimension and token. Low ids are the most frequent, so they are down-weighted."""
    random_weights = (
        splitmix64(np.arange(DIMENSIONS * vocab_size, dtype=np.uint64)).view(np.int64)
        / 2.0**63
    )
    return (
        random_weights.reshape(DIMENSIONS, vocab_size)
        * np.log1p(np.arange(1, vocab_size + 1) / 256)
    ).astype(np.float32)


def _curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    points = np.column_stack(
        [
            segment_sums(weights.take(token_ids), offsets, np.float64)
            for weights in projection
        ]
    )
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-30)
    return hilbert_keys(np.minimum((points + 1) * 2 ** (BITS - 1), 2**BITS - 1), BITS)


def _tokenize(
    texts: DataFrame, tokenizer_definition: str, end_id: int, token_dtype: str
) -> DataFrame:
    broadcast_definition = texts.sparkSession.sparkContext.broadcast(
        tokenizer_definition
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(broadcast_definition.value)
        projection = _build_projection_matrix(encoder.id_count)
        for batch in rebatch_by_size(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            ids_with_eos = pack_binary(
                np.insert(token_ids.astype(token_dtype), offsets[1:], end_id),
                lengths_to_offsets(token_counts),
            )
            keys = _curve_keys(token_ids, offsets, projection)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": keys,
                    "doc_tokens": token_counts,
                    "ids": ids_with_eos,
                }
            )

    return map_in_arrow(
        texts,
        tokenize_batches,
        "doc_id long, curve_key long, doc_tokens long, ids binary",
    )


def _range_sort(tokenized_docs: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Range-partition and sort by curve key. Also return the token offset of each `leg` (one pass over one range)."""
    num_partitions = shuffle_partitions(tokenized_docs.sparkSession)
    salt = pmod(xxhash64("doc_id"), lit(2**_SALT_BITS))
    salted = tokenized_docs.withColumn(
        "place", (shiftleft("curve_key", _SALT_BITS) + salt).cast("double")
    )
    weighted = salted.select(
        "place", explode(sequence(lit(1), "doc_tokens", lit(_TOKENS_PER_WEIGHT)))
    )
    quantiles = weighted.approxQuantile(
        "place",
        [i / num_partitions for i in range(num_partitions)],
        0.1 / num_partitions,
    )
    bucketizer = Bucketizer(
        splits=[-np.inf, *sorted(set(quantiles) or {0.0}), np.inf],
        inputCol="place",
        outputCol="range",
    )
    bucketed = bucketizer.transform(salted).withColumn(
        "range", col("range").cast("int")
    )
    doc_keys = ["range", "place", "doc_id", "doc_tokens"]
    segment_id = (col("copy") - 1) % CURVE_PASSES * (num_partitions + 1) + col("range")
    copies = (
        bucketed.groupBy(*doc_keys)
        .count()
        .withColumn("copy", explode(sequence(lit(1), "count")))
    )
    segment_sizes = dict(sorted(copies.groupBy(segment_id).sum("doc_tokens").collect()))
    copy_number = row_number().over(Window.partitionBy(*doc_keys).orderBy("ids"))
    partitioned = (
        bucketed.repartitionById(num_partitions + 1, "range")
        .withColumn("copy", copy_number)
        .withColumn("leg", segment_id)
    )
    segment_offsets = dict(
        zip(segment_sizes, accumulate(segment_sizes.values(), initial=0))
    )
    return partitioned.sortWithinPartitions("leg", *doc_keys, "copy"), segment_offsets


def _pieces(
    batch: pa.RecordBatch, global_offset: int, length: int, token_dtype: str
) -> pa.RecordBatch:
    """Split concatenated documents, starting at token `global_offset`, at every sequence boundary."""
    token_ids, offsets = unpack_binary(batch["ids"], token_dtype)
    split_points = np.union1d(
        offsets, np.arange(-global_offset % length, len(token_ids), length)
    )
    rows = np.searchsorted(offsets, split_points[:-1], "right") - 1
    sequence_ids, sequence_offsets = np.divmod(
        global_offset + split_points[:-1], length
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "start": split_points[:-1] - offsets[rows],
            "length": np.diff(split_points),
            "doc_tokens": batch["doc_tokens"].take(rows),
            "sequence_id": sequence_ids,
            "offset": sequence_offsets,
            "curve_key": batch["curve_key"].take(rows),
            "token_ids": pack_binary(token_ids.astype("<u4"), split_points),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most `length` tokens, returning one row per document chunk.

    Each document is encoded with the byte-level tokenizer and followed by `end_id`. A chunk has `id_col`, `start` (its
    token offset in the document), `length`, `doc_tokens`, `sequence_id`, `offset` (in the sequence), `curve_key` and
    `token_ids` (little-endian unsigned 32-bit integers). The result does not depend on how the input is partitioned.

    A null or empty text yields only `end_id`, and a long text spans as many sequences as needed. Every row is packed,
    including rows with a null id and each copy of a duplicate row. Ties on the curve key are broken by the id hash,
    then the id, then the tokens.
    """
    if length < 1:
        raise ValueError("The length must be positive")
    tokenizer_definition = read_tokenizer(docs.sparkSession, tokenizer_path)
    require_byte_level(tokenizer_definition)
    token_dtype = (
        "<u2"
        if max(WordEncoder(tokenizer_definition).id_count - 1, end_id) < 2**16
        else "<u4"
    )
    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    sorted_docs, segment_offsets = _range_sort(
        materialize_to_scratch(
            _tokenize(texts, tokenizer_definition, end_id, token_dtype), "tokens"
        )
    )

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offsets = dict(segment_offsets)
        for batch in rebatch_by_size(batches, "ids"):
            segment_ids = batch["leg"].to_numpy()
            for start, end in pairwise(run_offsets(segment_ids)):
                yield _pieces(
                    batch[start:end],
                    next_offsets[segment_ids[start]],
                    length,
                    token_dtype,
                )
                next_offsets[segment_ids[start]] += (
                    batch["doc_tokens"][start:end].sum().as_py()
                )

    return map_in_arrow(sorted_docs, split_batches, _PIECES_SCHEMA).withColumnRenamed(
        "doc_id", id_col
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, unpadded `token_ids` and `boundaries` (chunk start offsets)."""
    sorted_chunks = sort_array(collect_list(struct("offset", "token_ids")))
    return chunks.groupBy("sequence_id").agg(
        aggregate(
            sorted_chunks["token_ids"], lit(b""), lambda acc, x: concat(acc, x)
        ).alias("token_ids"),
        sorted_chunks["offset"].alias("boundaries"),
    )
