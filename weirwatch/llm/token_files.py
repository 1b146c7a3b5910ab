"""Read and write a tokenized corpus as a folder of plane files (see `plane_format`) and a manifest.

Each task attempt writes uniquely named files. The manifest is committed by Spark and lists only
files from successful attempts, so losing an executor causes no missing or duplicate data.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from weirwatch.llm.arrays import to_binary_array, split_batches
from weirwatch.llm.corpus import sort_texts_by_id
from weirwatch.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from weirwatch.llm.tokens import (
    build_shared_encoder,
    get_vocabulary_size,
    append_end_id,
)
from weirwatch.sources.files import HadoopFileSystem

MANIFEST_SCHEMA = (
    "file string, documents bigint, tokens bigint, bytes bigint, start bigint"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    plane_bits: int = PlaneLayout.plane_bits,
    block_ids: int = PlaneLayout.block_ids,
    file_ids: int = 1 << 27,
) -> None:
    """Write each document's token ids, followed by `end_id`, in ascending `doc_id` order.

    `folder` must not exist yet and must be accessible to PyArrow on every executor. The writer
    rolls over to a new file after at least `file_ids` tokens, but never splits a document across
    files. The Parquet table `manifest` records each file's `start` offset in the global token stream.

    A null or empty text produces only `end_id`. Null document ids sort first, and rows with the same
    `doc_id` are all written, ordered by a hash of their text. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    if HadoopFileSystem(spark).exists(folder):
        raise FileExistsError(f"{folder} exists already.")
    layout = PlaneLayout(
        max(get_vocabulary_size(tokenizer_path) - 1, end_id).bit_length(),
        plane_bits,
        block_ids,
    )
    encode = build_shared_encoder(spark, tokenizer_path)
    uri = HadoopFileSystem(spark).uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        remaining_batches = split_batches(batches)
        for file_index, first_batch in enumerate(remaining_batches):
            file_name = (
                f"{partition_id:08d}-{file_index:06d}-{uuid.uuid4().hex[:12]}.planes"
            )
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{file_name}") as stream:
                writer = PlaneWriter(stream, layout)
                for batch in chain([first_batch], remaining_batches):
                    ids, offsets = append_end_id(encode(batch["text"]), end_id)
                    writer.add(batch["doc_id"].to_pylist(), ids, offsets)
                    if writer.tokens >= file_ids:
                        break
                writer.finish()
                entry = {
                    "file": file_name,
                    "documents": writer.documents,
                    "tokens": writer.tokens,
                }
                entry["bytes"] = stream.tell()
            yield pa.RecordBatch.from_pylist([entry])

    files_df = sort_texts_by_id(docs).mapInArrow(
        write_partition, MANIFEST_SCHEMA.rpartition(",")[0]
    )
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("file"))
    files_df.withColumn("start", cumulative_tokens - col("tokens")).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, document and token counts, size and token offset."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, global `start` offset, `n_tokens` and binary `ids`.

    The ids are little-endian unsigned 32-bit integers. A corrupt file fails the job.
    """
    uri = HadoopFileSystem(spark).uri(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                for doc_ids, ids, offsets in PlaneReader(file).documents():
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": to_binary_array(ids, offsets - offsets[0]),
                        }
                    )

    manifest_df = read_manifest(spark, folder)
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return repartitioned_df.mapInArrow(read_partition, schema)
