"""Predefined queries that run each operator with production settings on a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from weirwatch.llm import sharding
from weirwatch.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    in_fold,
    text_bytes,
)
from weirwatch.llm.decontamination import detect_contamination
from weirwatch.llm.embedding_dedup import find_near_duplicate_vectors
from weirwatch.llm.jaccard_join import SimilarityConfig, find_near_duplicate_documents
from weirwatch.llm.language_model import score_documents
from weirwatch.llm.packing import pack_documents
from weirwatch.llm.quality_classifier import fit_quality_model, score_quality
from weirwatch.llm.repeats import RepeatConfig
from weirwatch.llm.substring_dedup import find_repeated_spans
from weirwatch.llm.token_files import read_token_files, write_token_files
from weirwatch.llm.tokens import resolve_tokenizer_path
from weirwatch.session import create_workspace

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_LENGTH = 2048
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
NUM_SHARDS = 40


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, component and keep flag at a cosine similarity of 0.9."""
    return find_near_duplicate_vectors(EMBEDDINGS.read(spark, data_dir), threshold=0.9)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = DOCUMENTS.read_spread(spark, data_dir)
    tokenizer = resolve_tokenizer_path(PACKING_TOKENIZER)
    workspace = create_workspace(spark, "packing")
    pieces = pack_documents(docs, tokenizer, PACKING_END_ID, workspace, SEQUENCE_LENGTH)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = DOCUMENTS.read_spread(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_quality_model(docs, LABELS.read(spark, data_dir).filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_passages",
        "focus_start",
        "focus_weight",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Markov and unigram likelihoods, with a seventh held out."""
    return score_documents(
        DOCUMENTS.read_spread(spark, data_dir), held_out=in_fold(2, 7)
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and links at 0.85 Jaccard similarity on 4-word shingles."""
    docs = DOCUMENTS.read_spread(spark, data_dir)
    return find_near_duplicate_documents(
        docs, SimilarityConfig(width=4, threshold=0.85)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match 13 words of a benchmark item, allowing up to 2 mismatches."""
    return detect_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 200 bytes, and hash the remaining text."""
    spans = find_repeated_spans(
        DOCUMENTS.read_spread(spark, data_dir), RepeatConfig(min_length=200)
    )
    zero = lit(0).cast("bigint")
    n_removed = aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return spans.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        array_size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards, and report its shard after scaling to 41."""
    texts = DOCUMENTS.read(spark, data_dir).select("doc_id", text_bytes())
    doc_metadata = texts.select(
        "doc_id",
        (octet_length("text").cast("bigint") + 16).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = sharding.shard_for_key("doc_id", NUM_SHARDS + 1)
    return sharding.assign_shards(doc_metadata, NUM_SHARDS).withColumn(
        "grown_shard", new_shard
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, and read back each document's position and checksum."""
    output_dir = f"{create_workspace(spark, 'token-files')}/tokens"
    docs = DOCUMENTS.read(spark, data_dir)
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(FILE_TOKENIZER), FILE_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )
