"""Pack documents into training sequences by concatenating token ids and splitting at a fixed length.

The first pass tokenizes each partition and records each document's offset within it. A prefix sum
over the partition totals converts these to global offsets, and the second pass splits at every
multiple of the sequence length. Neither pass shuffles texts or token ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from weirwatch.llm.arrays import (
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from weirwatch.llm.corpus import text_bytes, sort_texts_by_id
from weirwatch.llm.tokens import ID_TYPE, build_shared_encoder, append_end_id
from weirwatch.operators.lookup import attach
from weirwatch.session import stored_in


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    workspace: str,
    sequence_length: int = 2048,
    by_id: bool = False,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into fixed-length sequences.

    Returns one boundary record per document piece in a sequence: `doc_id`, `start` within the
    document, `length`, `doc_tokens`, `sequence_id`, `offset` within the sequence, and `ids` as
    little-endian unsigned 32-bit integers. Only the last sequence can be short. The tokenized
    documents are materialized in `workspace`, and the result reads them from there.

    A null or empty text produces only the end id. Rows with null or duplicate ids are included.
    Long texts span multiple sequences. Other columns are ignored, and empty input returns no rows.
    Documents are packed in input partition order, which can change between runs. Set `by_id` to
    sort them first: this requires a shuffle of the texts, but makes the sequences deterministic
    across runs and clusters.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one id.")
    texts = sort_texts_by_id(docs) if by_id else docs
    tokenized = stored_in(workspace, _tokenize_documents(texts, tokenizer, end_id))
    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    running_total = F.sum("tokens").over(Window.orderBy("part"))
    base_offsets = stored_in(
        workspace, totals.select("part", (running_total - col("tokens")).alias("base"))
    )

    doc_start = col("base") + col("place")
    doc_end = doc_start + col("doc_tokens")
    seq_starts = sequence(
        doc_start - doc_start % sequence_length, doc_end - 1, lit(sequence_length)
    )
    seq_start = col("window")
    piece_start = greatest(doc_start, seq_start)
    start = piece_start - doc_start
    length = least(doc_end, seq_start + sequence_length) - piece_start
    bytes_per_id = ID_TYPE.itemsize
    pieces = attach(tokenized, base_offsets, ["part"]).withColumn(
        "window", explode(seq_starts)
    )
    return pieces.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        expr(f"window DIV {sequence_length}").alias("sequence_id"),
        (piece_start - seq_start).alias("offset"),
        substring("ids", start * bytes_per_id + 1, length * bytes_per_id).alias("ids"),
    )


def build_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into training rows with `sequence_id`, `input_ids` and piece `boundaries`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """

    @arrow_udf("array<int>")
    def pad_sequences(packed: pa.Array) -> pa.Array:
        ids, offsets = flatten_binary(packed, ID_TYPE)
        lengths = np.diff(offsets)
        padded_offsets = lengths_to_offsets(
            np.where(lengths & (lengths - 1), sequence_length, lengths)
        )
        values = np.full(padded_offsets[-1], pad_id, np.int32)
        values[concat_ranges(padded_offsets[:-1], lengths)] = ids
        return pa.ListArray.from_arrays(padded_offsets, values)

    piece = struct("offset", "doc_id", "start", "length", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    packed_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    boundaries = transform("pieces", lambda x: x.dropFields("ids"))
    return grouped.select(
        "sequence_id",
        pad_sequences(packed_ids).alias("input_ids"),
        boundaries.alias("boundaries"),
    )


def _tokenize_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    encode = build_shared_encoder(docs.sparkSession, tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in split_batches(batches):
            ids, offsets = append_end_id(encode(batch["text"]), end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id),
                    "place": batch_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )
            batch_offset += len(ids)

    texts = docs.select(col("doc_id").cast("bigint"), text_bytes())
    schema = "doc_id bigint, part bigint, place bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(tokenize_partition, schema)
