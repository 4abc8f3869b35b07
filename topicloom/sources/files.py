"""Utilities for Hadoop-compatible file systems."""

from pyspark.sql import SparkSession

# Parquet options for large tables. The default codec only compresses repeated sequences, which are
# rare in vector data. On that data, level 1 is Zstandard's fastest level and compresses best.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class HadoopFileSystem:
    """Wrapper for the file system containing ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def publish(self, staged: str, target: str) -> bool:
        """Rename a staged file or directory to ``target``. Return False if the target exists."""
        if not self.exists(target) and self._fs.rename(
            self._path(staged), self._path(target)
        ):
            return True
        if not self.exists(target):
            raise OSError(f"could not rename {staged} to {target}")
        return False
