"""File and folder operations on the file system that Spark resolves for a path."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 16


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API for listings, renames and small metadata files."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        entries = fs.listStatus(hadoop_path)
        return sorted(entries[i].getPath().getName() for i in range(len(entries)))

    def smallest(self, folder: str) -> str:
        """Return the name of the smallest file in a folder that contains only files."""
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatus(hadoop_path)
        files = (entries[i] for i in range(len(entries)))
        return min(files, key=lambda file: file.getLen()).getPath().getName()

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, targets: Mapping[str, str]) -> None:
        """Move paths to their targets concurrently, since a move is a copy on object stores."""
        with ThreadPoolExecutor(
            min(len(targets) // 4 + 1, _MAX_CONCURRENT_MOVES)
        ) as pool:
            list(pool.map(self.move, targets, targets.values()))

    def read_note(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def own_folder(self, parent: str) -> "OwnFolder":
        """Return a unique path under `parent` with a callback that deletes it.

        The callback is the only delete operation this class exposes.
        """
        path = f"{parent}/work-{uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        return OwnFolder(path, lambda: fs.delete(hadoop_path, True))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new folder path that is deleted on success and kept for recovery on failure."""
        folder = self.own_folder(parent)
        yield folder.path
        folder.remove()


class OwnFolder(NamedTuple):
    """A working folder owned by this run, and therefore safe for it to delete."""

    path: str
    remove: Callable[[], object]
