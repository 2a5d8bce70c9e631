"""File operations used by tables, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def resolve(self, path: str) -> str:
        """Return the fully qualified URI of an existing path."""
        return self._files.resolvePath(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        statuses = self._files.globStatus(self._path(pattern)) or ()
        return [status.getPath().toString() for status in statuses]

    def names(self, folder: str) -> list[str]:
        """List the names of the entries directly under `folder`, or return an empty list if it does not exist."""
        statuses = (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else ()
        )
        return [status.getPath().getName() for status in statuses]

    def move(self, names: Collection[str], source_dir: str, target_dir: str) -> None:
        """Move the named files or folders from `source_dir` to `target_dir`, where they must not already exist."""
        if names:
            self._files.mkdirs(self._path(target_dir))
        for name in names:
            if not self._files.rename(
                self._path(f"{source_dir}/{name}"), self._path(f"{target_dir}/{name}")
            ):
                raise OSError(
                    f"could not move {name} from {source_dir} to {target_dir}"
                )

    def remove(self, folder: str) -> None:
        """Delete a folder recursively. Callers must only pass folders they created in this run."""
        self._files.delete(self._path(folder), True)

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._files.setTimes(self._path(path), epoch_millis, -1)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
