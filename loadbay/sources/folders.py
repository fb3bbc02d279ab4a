"""Directory operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. It can delete only entries whose names it generated."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_hadoop(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_names: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for non-Spark readers and writers."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            p.rpartition("/")[2]
            for p in self._paths(self._files.listStatus(self._root))
        )

    def hidden(self) -> list[str]:
        """Recursively list the relative paths of entries whose names start with "_" or "."."""
        hidden_paths, parent_globs = [], []

        def glob_status(pattern: str):
            return self._files.globStatus(
                self._to_hadoop(self / "/".join([*parent_globs, pattern]))
            )

        while glob_status("*"):
            paths = self._paths(glob_status("[_.]*"))
            parent_globs.append("*")
            hidden_paths += [
                "/".join(path.split("/")[-len(parent_globs) :]) for path in paths
            ]
        return hidden_paths

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in seconds, by the file system's clock."""
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in self._files.listStatus(self._root)
        }

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name owned by this instance."""
        name = f"{prefix}-{uuid4().hex[:16]}"
        self._own_names.add(name)
        return name

    def touch(self, name: str) -> None:
        """Write an empty file."""
        self._files.create(self._to_hadoop(self / name), True).close()

    def publish(self, name: str, final_name: str) -> None:
        """Rename an entry from `new_name` to its final name."""
        if not self._files.rename(
            self._release(name), self._to_hadoop(self / final_name)
        ):
            raise OSError(f"could not rename {self / name} to {final_name}")

    def discard(self, name: str) -> None:
        """Delete an entry whose name was generated by `new_name`."""
        self._files.delete(self._release(name), True)

    def make_temporary(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the Spark application exits; return its path."""
        name = self.new_name(prefix)
        temp_path = self._release(name)
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return self / name

    def _paths(self, file_statuses) -> list[str]:
        # Join the paths in the JVM, since one Py4J call per entry would dominate a large listing.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_statuses
        )
        path_seq = getattr(self._jvm, "scala.runtime.ScalaRunTime").genericWrapArray(
            paths
        )
        return path_seq.mkString("\n").splitlines()

    def _release(self, name: str):
        if name not in self._own_names:
            raise ValueError(f"{self / name} was not made by this run")
        self._own_names.remove(name)
        return self._to_hadoop(self / name)
