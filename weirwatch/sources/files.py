"""Small-file I/O and folder operations on the cluster's configured file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 << 20


class HadoopFileSystem:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers don't support."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, location: str):
        path = self._path(location)
        fs = path.getFileSystem(self._settings)
        # The checksummed local file system doesn't support append.
        if fs.getUri().getScheme() == "file":
            fs = fs.getRawFileSystem()
        return fs, path

    def uri(self, location: str) -> str:
        """Return the fully qualified URI, so other libraries resolve the same location as Spark."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self, location: str) -> bool:
        """Return whether a file or folder exists at the location."""
        fs, path = self._locate(location)
        return fs.exists(path)

    def is_file(self, location: str) -> bool:
        """Return whether the location exists and is a file."""
        fs, path = self._locate(location)
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
        fs, path = self._locate(folder)
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def read(self, file_path: str) -> bytes:
        """Read an entire file, raising ValueError if it exceeds `MAX_FILE_BYTES`."""
        content = self.tail(file_path, MAX_FILE_BYTES + 1)
        if len(content) > MAX_FILE_BYTES:
            raise ValueError(f"{file_path} is larger than {MAX_FILE_BYTES} bytes.")
        return content

    def tail(self, file_path: str, size: int) -> bytes:
        """Read the last `size` bytes of a file, or the entire file if it is shorter."""
        fs, path = self._locate(file_path)
        with closing(fs.open(path)) as stream:
            stream.seek(max(0, fs.getFileStatus(path).getLen() - size))
            return bytes(stream.readNBytes(size))

    def create(self, file_path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        fs, path = self._locate(file_path)
        with closing(fs.create(path, False)) as stream:
            stream.write(content)

    def append(self, file_path: str, content: bytes) -> None:
        """Append to a file, creating it if it doesn't exist."""
        fs, path = self._locate(file_path)
        output_stream = fs.append(path) if fs.exists(path) else fs.create(path, False)
        with closing(output_stream) as stream:
            stream.write(content)

    def move_unless_present(self, source: str, target: str) -> bool:
        """Rename `source` to `target` and return True, or return False if `target` exists."""
        fs, path = self._locate(target)
        if fs.exists(path):
            return False
        fs.mkdirs(path.getParent())
        if not fs.rename(self._path(source), path):
            raise OSError(f"Could not move {source} to {target}.")
        return True

    def claim(self, folder: str) -> Callable[[], object] | None:
        """Create a folder and return a callback that deletes it, or None if it already exists."""
        fs, path = self._locate(folder)
        if fs.exists(path):
            return None
        fs.mkdirs(path)
        return lambda: fs.delete(path, True)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a staging path that Spark readers ignore. Anything left in it is deleted on exit."""
        staging_path = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            fs, path = self._locate(staging_path)
            fs.delete(path, True)

    def write_once(self, target: str, write_fn: Callable[[str], None]) -> bool:
        """Write a folder atomically and return whether this call created it.

        `write_fn` writes to the staging path it is given. An existing target is left unchanged.
        """
        if self.exists(target):
            return False
        with self.staging(target.rpartition("/")[0]) as staging_path:
            write_fn(staging_path)
            return self.move_unless_present(staging_path, target)
