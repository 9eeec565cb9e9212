"""Hadoop FileSystem helpers to list, rename and concatenate files, and to read and write small control files."""

from collections.abc import Iterable, Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or a local disk. Bulk data never passes through Python."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, as Spark reports it in `_metadata.file_path`."""
        qualified_path = self._files.makeQualified(self._hadoop_path).toString()
        return Location(self._spark, qualified_path)._hadoop_path.toUri().toString()

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if this is not a directory."""
        if not self.is_folder():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def file_sizes(self) -> Iterator[int]:
        """Yield the size of each file under this path, using a lazy recursive listing."""
        listing = self._files.listFiles(self._hadoop_path, True)
        while listing.hasNext():
            yield listing.next().getLen()

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`. Fails if `target` already exists."""
        if self._files.exists(target._hadoop_path):
            raise FileExistsError(target.path)
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def concatenate(self, parts: Iterable["Location"]) -> None:
        """Concatenate `parts` into a new file, streaming through a small buffer. Fails if the file already exists."""
        output_stream = self._files.create(self._hadoop_path, False)
        try:
            for part in parts:
                input_stream = part._files.open(part._hadoop_path)
                try:
                    input_stream.transferTo(output_stream)
                finally:
                    input_stream.close()
        finally:
            output_stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a UTF-8 file. Fails if the file already exists."""
        temp_file = Location(self._spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
