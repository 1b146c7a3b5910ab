"""Test that token files round-trip token IDs exactly and in document order."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext

from tests.llm.samples import documents, make_edge_case_rows, generate_text
from weirwatch.llm import token_files
from weirwatch.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from weirwatch.llm.token_files import read_manifest, read_token_files, write_token_files
from weirwatch.llm.tokens import ID_TYPE, resolve_tokenizer_path

NAME, END = "byte_bpe_50k.json", 2
ROWS = [
    (i * 37 % 101, generate_text(i, 5 * i)) for i in range(60)
] + make_edge_case_rows()


def written(token_ids: np.ndarray, layout: PlaneLayout) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for doc_id, doc_tokens in enumerate(np.array_split(token_ids.astype(ID_TYPE), 3)):
        writer.add([doc_id], doc_tokens, np.array([0, len(doc_tokens)]))
    writer.finish()
    return stream.getvalue().to_pybytes()


def assert_token_files_match(spark, output_dir, rows, plain_ids):
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    end_offsets = np.cumsum([row.n_tokens for row in actual]).tolist()
    assert [row.start + row.n_tokens for row in actual] == end_offsets
    sorted_doc_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda x: (x is not None, x)
    )
    assert [row.doc_id for row in actual] == sorted_doc_ids
    expected = Counter((doc_id, *plain_ids(NAME, text), END) for doc_id, text in rows)
    assert (
        Counter((row.doc_id, *np.frombuffer(row.ids, ID_TYPE)) for row in actual)
        == expected
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bits", [1, 16, 17, 32])
def test_range_reads_return_written_token_ids(id_bits, plane_bits):
    token_ids = np.random.default_rng(0).integers(0, 2**id_bits, 1_000)
    reader = PlaneReader(
        pa.BufferReader(written(token_ids, PlaneLayout(id_bits, plane_bits, 77)))
    )
    for start, stop in [
        (0, 1_000),
        (0, 0),
        (76, 78),
        (77, 154),
        (999, 1_000),
        (1_000, 1_000),
    ]:
        assert reader.ids(start, stop).tolist() == token_ids[start:stop].tolist()


def test_plane_layout_compresses_better_than_flat_array():
    token_ids = np.random.default_rng(0).geometric(0.002, 200_000)
    compressed_flat_array = zstandard.compress(token_ids.astype("<u2").tobytes(), 3)
    assert len(written(token_ids, PlaneLayout())) < 0.9 * len(compressed_flat_array)


def test_reader_skips_chunks_outside_range_and_detects_corruption():
    token_ids = np.random.default_rng(0).integers(0, 2**16, 1_000)
    content = bytearray(written(token_ids, PlaneLayout(block_ids=100)))
    # Flip a bit in the first plane to simulate corruption.
    content[60] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(content)))
    assert reader.ids(100, 1_000).tolist() == token_ids[100:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="cut short"):
        PlaneReader(pa.BufferReader(bytes(content[:500])))


def test_rejects_token_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="more than 16 bits"):
        written(np.array([1, 2, 2**16]), PlaneLayout())


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_documents_round_trip_in_order(spark, plain_ids, tmp_path, settings, rows):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    output_dir = str(tmp_path / "token files")
    docs_df = documents(spark, rows)
    write_token_files(
        docs_df,
        output_dir,
        resolve_tokenizer_path(NAME),
        END,
        1,
        block_ids=500,
        file_ids=2_000,
    )
    assert_token_files_match(spark, output_dir, rows, plain_ids)
    assert read_manifest(spark, output_dir).count() > 5 or not rows
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, resolve_tokenizer_path(NAME), END)


def test_ignores_files_from_failed_task_attempts(
    spark, plain_ids, tmp_path, monkeypatch
):
    class FailOnceWriter(PlaneWriter):
        def finish(self):
            PlaneWriter.finish(self)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    monkeypatch.setattr(token_files, "PlaneWriter", FailOnceWriter)
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, ROWS[:20]), str(output_dir), resolve_tokenizer_path(NAME), END
    )
    assert (
        len(list(output_dir.glob("*.planes")))
        == 2 * read_manifest(spark, str(output_dir)).count()
    )
    assert_token_files_match(spark, str(output_dir), ROWS[:20], plain_ids)
