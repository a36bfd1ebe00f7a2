"""File system operations that the DataFrame API lacks, implemented with the session's Hadoop client."""

import re
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

# Folders created by this run with ``Folder.claim``. Only these are ever deleted.
_claimed: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._new_path = self._hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def _at(self, name: str = ""):
        return self._new_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._fs.exists(self._at())

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._at())
        ]

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._fs.exists(self._at(name))

    def has_file(self, name: str) -> bool:
        """Return whether an entry exists and is a file."""
        return self.has(name) and self._fs.getFileStatus(self._at(name)).isFile()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        if not self._fs.mkdirs(self._at()):
            raise OSError(f"could not create {self.path}")

    def bytes_in(self, name: str) -> int:
        """Return the total size of an entry in bytes, including any nested files."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def mark(self, name: str) -> None:
        """Create an empty marker file; fails if it exists."""
        self._fs.create(self._at(name), False).close()

    def move_parts(self, target: "Folder") -> None:
        """Move the part files of a completed write into ``target``."""
        for name in self.names():
            if name.startswith("part-") and not self._fs.rename(
                self._at(name), target._at(name)
            ):
                raise OSError(
                    f"could not move {name} from {self.path} to {target.path}"
                )

    @cached_property
    def _codecs(self):
        return self._hadoop.io.compress.CompressionCodecFactory(self._fs.getConf())

    def head_of(self, path: str, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` of a file on the same file system, decompressing if it has a codec suffix."""
        hadoop_path = self._new_path(path)
        stream = self._fs.open(hadoop_path)
        try:
            if codec := self._codecs.getCodec(hadoop_path):
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def claim(self) -> bool:
        """Create the folder and register it as owned by this run. Return False if it already exists."""
        if self.exists():
            return False
        self.create()
        _claimed.add(self.path)
        return True

    def remove_if_claimed(self) -> bool:
        """Recursively delete the folder, but only if this run created it with ``claim``."""
        if self.path not in _claimed:
            return False
        _claimed.remove(self.path)
        return self._fs.delete(self._at(), True)


class TemporaryFolder(Folder):
    """A randomly named folder that is created on initialization and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        if not self.claim():
            raise FileExistsError(self.path)
        self._fs.deleteOnExit(self._at())

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self.remove_if_claimed()
        self._fs.cancelDeleteOnExit(self._at())


class Generations:
    """Versioned subfolders. Each new generation is staged separately and becomes current once published."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def current(self) -> str:
        """Return the path of the latest published generation, or of generation 0 if none is published."""
        return self._path(self._published())

    def following(self) -> str:
        """Return the path for the next generation."""
        return self._path(max(self._numbers(), default=0) + 1)

    def publish(self, path: str) -> None:
        """Make a generation current by writing its ``_PUBLISHED`` marker."""
        self._folder.mark(f"{path.rpartition('/')[2]}/_PUBLISHED")

    def all(self) -> list[str]:
        """Return the paths of all generations, including unpublished ones."""
        return [self._path(generation) for generation in self._numbers()]

    def replaced(self) -> list[str]:
        """Return the paths of generations older than the current one."""
        current_generation = self._published()
        return [
            self._path(generation)
            for generation in self._numbers()
            if generation < current_generation
        ]

    def _path(self, generation: int) -> str:
        return f"{self._folder.path}/generation-{generation}"

    def _published(self) -> int:
        return next(
            (
                n
                for n in self._numbers()
                if self._folder.has(f"generation-{n}/_PUBLISHED")
            ),
            0,
        )

    def _numbers(self) -> list[int]:
        matches = (
            re.fullmatch(r"generation-(\d+)", name) for name in self._folder.names()
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)
