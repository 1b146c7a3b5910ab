"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py [--by-id] TABLES OUTPUT

TABLES is a directory containing `documents.parquet`, `labels.parquet` and `benchmark.parquet`.
Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, including any extra columns. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, crc32

from weirwatch.llm import queries
from weirwatch.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from weirwatch.llm.decontamination import decontaminate
from weirwatch.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from weirwatch.llm.packing import pack_documents, build_sequences
from weirwatch.llm.quality_classifier import fit_quality_model, filter_by_quality
from weirwatch.llm.repeats import RepeatConfig
from weirwatch.llm.substring_dedup import remove_repeats
from weirwatch.llm.tokens import resolve_tokenizer_path
from weirwatch.session import build_session, create_workspace, scratch_tables, stored_in
from weirwatch.sources.tables import spread


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the quality labels and drop documents that score below 0.5.

    Scores depend only on the text, so null and empty texts get the same prediction, as do
    duplicate rows. If there are no labels, all documents are kept.
    """
    return filter_by_quality(docs, fit_quality_model(docs, LABELS.read(spark, sf_dir)))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles).

    Duplicate rows are reduced to one. Documents with no words or a null ID never match.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes and recompute `n_chars`.

    Documents that become empty are dropped. Null and already empty texts are left unchanged.
    """
    deduplicated_df = remove_repeats(docs, RepeatConfig(min_length=200))
    return deduplicated_df.withColumn("n_chars", char_length("text").cast("bigint"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or approximate match of a benchmark passage.

    Each row is checked independently. Null and empty texts are kept.
    """
    return decontaminate(docs, BENCHMARK.read(spark, sf_dir))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, by_id: bool = False
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document chunk.

    A null or empty text yields only the EOS token. `by_id` sorts the documents first.
    """
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    workspace = create_workspace(spark, "packing")
    eos_id = queries.PACKING_END_ID
    sequence_length = queries.SEQUENCE_LENGTH
    chunks_df = pack_documents(
        docs, tokenizer_path, eos_id, workspace, sequence_length, by_id
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, by_id: bool = False) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet.

    `by_id` makes the packing order deterministic, at the cost of one extra shuffle of the texts.
    """
    docs = spark.read.parquet(DOCUMENTS.path(sf_dir))
    *filter_stages, (_, packing_stage) = STAGES
    if by_id:
        packing_stage = partial(packing_stage, by_id=True)
    with scratch_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, spread(docs, "doc_id"), sf_dir))
        packed_df = packing_stage(spark, spread(docs, "doc_id"), sf_dir)
        return stored_in(create_workspace(spark, "corpus-pipeline"), packed_df)


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    parser.add_argument(
        "--by-id", action="store_true", help="pack in the same order in every run"
    )
    args = parser.parse_args()
    chunks_df = run(build_session("corpus-pipeline"), args.tables, args.by_id)
    build_sequences(chunks_df, queries.SEQUENCE_LENGTH).write.parquet(args.output)


if __name__ == "__main__":
    main()
