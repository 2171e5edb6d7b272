"""File system operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from reelrank.runtime import task_count


class FileSystem:
    """Wrapper for the Hadoop file system at ``root``, using the session's credentials and config."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def make_folder(self, path: str) -> str:
        """Create a directory if it is missing, and return its fully qualified URI."""
        qualified_path = self._files.makeQualified(self._path(path))
        self._files.mkdirs(qualified_path)
        return qualified_path.toUri().toASCIIString()

    def list_names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Concatenate in the JVM, because fetching thousands of entries one by one is slow.
        entries = self._files.listStatus(self._path(directory))
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rsplit("/", 1)[-1] for path in listing.splitlines())

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 text file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        stream = self._files.create(self._path(f"{path}.draft"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{path}.draft", path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")


def write_files(files: DataFrame, output_dir: str) -> str:
    """Write each row's ``content`` to its relative ``path`` under ``output_dir``, in parallel.

    Files are renamed into place only once complete, so a stream can safely watch the directory.
    Spark cannot control output file names, so the executors use pyarrow, which reads storage
    credentials from the executor environment rather than the session's Hadoop configuration.
    """
    uri = (
        FileSystem(files.sparkSession, output_dir)
        .make_folder(output_dir)
        .replace("s3a://", "s3://", 1)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if {"", ".."} & set(path.split("/")):
                    raise ValueError(f"{path} is no path inside the folder")
                if "/" in path:
                    fs.create_dir(f"{root}/{path.rpartition('/')[0]}")
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{path}")
            yield batch.select(["path"])

    repartitioned = files.select("path", "content").repartition(
        task_count(files.sparkSession), "path"
    )
    repartitioned.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
    return output_dir
