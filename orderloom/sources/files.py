"""Small-file I/O and directory listings on any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URI. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def child(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._locate("")).isFile()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        )

    def size(self) -> int:
        """Return the total size in bytes of the path, including subdirectories."""
        return self._fs.getContentSummary(self._locate("")).getLength()

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._locate(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.pending-{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, old_name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._locate(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target):
            raise FileExistsError(self.child(new_name))
        if not self._fs.rename(self._locate(old_name), target):
            raise OSError(
                f"Could not rename {self.child(old_name)} to {self.child(new_name)}"
            )

    def _locate(self, name: str):
        return self._new_path(self.child(name))


class ScratchFolder(Folder):
    """Context manager that creates a randomly named temporary directory under ``parent`` and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def __enter__(self) -> "ScratchFolder":
        self.create()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._locate(""), True)
