"""A token id file format that transposes blocks into separately compressed bit or byte planes.

The high bits of ids are mostly zero and the low bits are noisy. Storing each bit or byte position
of a block as a separate plane lets the compressor adapt to each plane's distribution.

    magic | planes of chunk 0 | planes of chunk 1 | ... | index | size of the index (8 bytes)

Every plane is one zstandard frame with a checksum. The index is a single-row Arrow IPC stream with
the layout, the end offset of every plane, and the id and length of every document.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, fields
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from weirwatch.llm.arrays import lengths_to_offsets, find_run_offsets
from weirwatch.llm.tokens import ID_TYPE

MAGIC = b"PLANES\x00\x01"
SIZE_BYTES = 8
IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class PlaneLayout:
    """Storage layout: `id_bits` bits per id, `block_ids` ids per chunk, and 1- or 8-bit planes."""

    id_bits: int = 16
    plane_bits: int = 8
    block_ids: int = 1 << 17

    def __post_init__(self):
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bits <= 32
            or self.block_ids < 1
        ):
            raise ValueError(f"Not a possible layout: {self}.")

    @property
    def planes(self) -> int:
        """The number of planes in a chunk."""
        return -(-self.id_bits // self.plane_bits)

    def transpose(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the planes of a block, least significant first."""
        for plane_index in range(self.planes):
            values = (ids >> plane_index * self.plane_bits).astype(np.uint8)
            yield values if self.plane_bits == 8 else np.packbits(values & 1)

    def restore(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reconstruct a block of `count` token ids from its planes."""
        ids = np.zeros(count, ID_TYPE)
        for plane_index, plane_bytes in enumerate(planes):
            values = np.frombuffer(plane_bytes, np.uint8)
            values = (
                values if self.plane_bits == 8 else np.unpackbits(values, count=count)
            )
            ids |= values.astype(ID_TYPE) << plane_index * self.plane_bits
        return ids


class PlaneWriter:
    """Writes documents to a stream incrementally, buffering less than one block between calls."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout, level: int = 1):
        self.documents = self.tokens = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._waiting = np.empty(0, ID_TYPE)
        self._index = {"plane_ends": [], "doc_ids": [], "doc_lengths": []}
        stream.write(MAGIC)

    def add(
        self, doc_ids: list[int | None], ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document offsets."""
        if int(ids.max(initial=0)) >> self._layout.id_bits:
            raise ValueError(
                f"The id {ids.max()} needs more than {self._layout.id_bits} bits."
            )
        self._index["doc_ids"] += doc_ids
        self._index["doc_lengths"] += np.diff(offsets).tolist()
        self.documents += len(doc_ids)
        self.tokens += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush any remaining partial chunk and write the index."""
        if len(self._waiting):
            self._write_chunk()
        columns = {name: [value] for name, value in asdict(self._layout).items()}
        for name, values in self._index.items():
            columns[name] = pa.array([values], pa.list_(pa.int64()))
        index = pa.record_batch(columns)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, index.schema, options=options) as writer:
            writer.write_batch(index)
        index_size = self._stream.write(sink.getvalue())
        self._stream.write(index_size.to_bytes(SIZE_BYTES, "little"))

    def _write_chunk(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        for plane in self._layout.transpose(block):
            self._stream.write(self._compressor.compress(plane))
            self._index["plane_ends"].append(self._stream.tell())


class PlaneReader:
    """Reads any range of token ids from a file, decompressing only the overlapping chunks."""

    def __init__(self, file: pa.NativeFile):
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("Not a file of token planes.")
        index_end = file.size() - SIZE_BYTES
        index_size = int.from_bytes(file.read_at(SIZE_BYTES, index_end), "little")
        if not 0 < index_size <= index_end - len(MAGIC):
            raise ValueError("The file of token planes is cut short.")
        index = pa.ipc.open_stream(
            file.read_at(index_size, index_end - index_size)
        ).read_next_batch()
        self.layout = PlaneLayout(
            *(index[field.name][0].as_py() for field in fields(PlaneLayout))
        )
        self.doc_ids = index["doc_ids"].flatten()
        self.doc_offsets = lengths_to_offsets(index["doc_lengths"].flatten().to_numpy())
        self._plane_offsets = [len(MAGIC), *index["plane_ends"].flatten().to_pylist()]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at file-relative positions `[start, stop)`."""
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}.")
        chunk_size = self.layout.block_ids
        chunks = map(self._chunk, range(start // chunk_size, -(-stop // chunk_size)))
        return np.concatenate([np.empty(0, ID_TYPE), *chunks])[start % chunk_size :][
            : stop - start
        ]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield all documents in batches of (doc ids, token ids, file-relative token offsets)."""
        for start, end in pairwise(
            find_run_offsets(self.doc_offsets[1:] // IDS_PER_READ)
        ):
            offsets = self.doc_offsets[start : end + 1]
            yield self.doc_ids[start:end], self.ids(offsets[0], offsets[-1]), offsets

    def _chunk(self, chunk_index: int) -> np.ndarray:
        layout = self.layout
        offsets = self._plane_offsets[
            chunk_index * layout.planes : (chunk_index + 1) * layout.planes + 1
        ]
        compressed = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            compressed[start - offsets[0] : end - offsets[0]]
            for start, end in pairwise(offsets)
        )
        count = min(
            layout.block_ids, self.doc_offsets[-1] - chunk_index * layout.block_ids
        )
        return layout.restore(
            [self._decompressor.decompress(frame) for frame in frames], count
        )
