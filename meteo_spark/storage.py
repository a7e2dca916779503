"""Shared storage accessible to all executors, and helpers for materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meteo_spark.session import runs_on_one_machine, temporary_settings

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class SharedPath:
    """A file or directory path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI, for libraries other than Spark."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_empty(self) -> bool:
        """Return whether this directory is empty or does not exist."""
        return not self.exists() or len(self._files.listStatus(self._path)) == 0

    def children(self) -> list["SharedPath"]:
        """List this directory non-recursively. Return an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [
            SharedPath(self._spark, entry.getPath().toString()) for entry in entries
        ]

    def set_modified(self, epoch_millis: int) -> None:
        """Set this file's modification time."""
        self._files.setTimes(self._path, epoch_millis, -1)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small text file written by :meth:`write_text`."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file."""
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or directory."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a subdirectory with a unique name starting with ``prefix``."""
        return OwnFolder(self._spark, str(self), prefix)


class OwnFolder(SharedPath):
    """A uniquely named directory created by the current run. Only that run may delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}_{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory recursively when the application exits."""
        self._files.deleteOnExit(self._path)


def shared_folder(spark: SparkSession) -> SharedPath:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on one machine may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not location:
        if not runs_on_one_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meteo-spark-"))
        location = sc.getCheckpointDir()
    return SharedPath(spark, location)


def scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create a shared scratch directory, deleted when the :func:`scratch_scope` (or else the application) exits."""
    scratch_dir = shared_folder(spark).new_folder(prefix)
    if not register_cleanup(scratch_dir.remove):
        scratch_dir.remove_on_exit()
    return scratch_dir


def register_cleanup(callback: Callable[[], object]) -> bool:
    """Register an exit callback on the enclosing :func:`scratch_scope`. Return ``False`` if no scope is active."""
    scope = _current_scope.get()
    if scope is not None:
        scope.callback(callback)
    return scope is not None


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories and warehouses created inside the ``with`` block."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def _write_and_reload(df: DataFrame, output_dir: SharedPath) -> DataFrame:
    df.write.parquet(f"{output_dir}/data")
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/data")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in shared storage and reading it back.

    This truncates the lineage, survives executor loss, and gives Spark size statistics for the result.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, "rows"))


@contextmanager
def intermediate_results(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`scratch_scope` and yield a function to materialize a single result that outlives the scope."""
    result_dir = scratch_folder(spark, "rows")
    with scratch_scope():
        yield lambda df: _write_and_reload(df, result_dir)


@contextmanager
def kept_for_reuse(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block, allowing AQE to coalesce its partitions.

    Cached partitions are recomputed if an executor is lost.
    """
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
