"""File stream reader setup and file system operations that Spark does not provide."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader for files of any age. Files must appear atomically, e.g. by rename."""
    # By default, Spark silently skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class Folder:
    """A directory on the Hadoop file system for its URI (HDFS, an object store or local disk)."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(location))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(root).toString()

    @property
    def escaped_uri(self) -> str:
        return self._hadoop_path(self.uri).toUri().toASCIIString()

    def child(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def matches(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._path(pattern)))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a Hadoop glob, relative to this directory."""
        statuses = self._fs.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Concatenate the paths in the JVM so that a single Py4J call transfers all of them.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path[len(self.uri) + 1 :] for path in joined_paths.split("\0")]

    def is_folder(self, name: str) -> bool:
        return self._fs.getFileStatus(self._path(name)).isDirectory()

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._path(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._path(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        self._fs.delete(self._path(name), True)

    def _path(self, name: str):
        return self._hadoop_path(self.child(name))
