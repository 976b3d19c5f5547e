"""Small-file I/O and scratch directories on any Hadoop file system that Spark can resolve."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_OUTPUT_ENTRY_PATTERN = re.compile(r"\.?(part-\d|_SUCCESS)|_temporary|__magic|year=")


class SharedPath:
    """A Hadoop path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(self._conf)

    def _java(self, class_name: str):
        return getattr(self._spark.sparkContext._jvm, class_name)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text. Intended for small files."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Overwrite this file with `text`, creating it and its parent directory if needed."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create_atomically(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write. Fails if it exists."""
        temp_file = self._draft()
        temp_file.write_text(text)
        self._take_over(temp_file)

    def copy_to(self, target: str) -> None:
        """Copy this file to `target`, atomically replacing any existing file."""
        destination = SharedPath(self._spark, target)
        temp_file = destination._draft()
        delete_source = False
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            self._fs,
            self._path,
            temp_file._fs,
            temp_file._path,
            delete_source,
            self._conf,
        )
        if destination.exists():
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            file_context_class = self._java("org.apache.hadoop.fs.FileContext")
            file_context = file_context_class.getFileContext(
                destination._fs.getUri(), self._conf
            )
            file_context.rename(temp_file._path, destination._path, rename_options)
        else:
            destination._take_over(temp_file)

    def move_to(self, target: str) -> None:
        """Move this file to `target`, which must not exist and must be on the same file system."""
        SharedPath(self._spark, target)._take_over(self)

    def remove_emptied(self) -> None:
        """Delete an empty directory that the caller created. Fails if it is not empty."""
        recursive = False
        self._fs.delete(self._path, recursive)

    def _draft(self) -> "SharedPath":
        return SharedPath(
            self._spark, f"{self._path.getParent()}/.{uuid.uuid4().hex}.draft"
        )

    def _take_over(self, source: "SharedPath") -> None:
        if self.exists() or not self._fs.rename(source._path, self._path):
            raise FileExistsError(f"{self.qualified()} was created by another writer")


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Convert a qualified Hadoop path to an Arrow file system and path. Tasks cannot use Hadoop."""
    scheme, _, remainder = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), remainder
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(remainder, '/:@')}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the path for the job output `name`, after checking that it is safe to overwrite.

    To prevent data loss, raises `FileExistsError` if it contains anything but earlier job output.
    """
    path = f"{output_dir}/{name}"
    unexpected = [
        entry
        for entry in SharedPath(spark, path).names()
        if not _OUTPUT_ENTRY_PATTERN.match(entry)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]!r}, which is no output of this job"
        )
    return path


_scopes: ContextVar[tuple[set["ScratchFolder"], ...]] = ContextVar(
    "scratch_scopes", default=()
)


class ScratchFolder(SharedPath):
    """A folder that all executors can reach, made under a fresh name in `spark.checkpoint.dir`.

    It lasts until the enclosing `scratch_scope` ends, or else the application. Nothing but such a
    folder is ever removed with its content.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark, f"{_get_scratch_root(spark)}/fleetmix-{prefix}-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
        self._enter(_scopes.get())

    def _enter(self, scopes: tuple[set["ScratchFolder"], ...]) -> None:
        self._scopes = scopes
        if scopes:
            scopes[-1].add(self)

    def outlive_scope(self) -> None:
        """Transfer ownership of this directory from its `scratch_scope` to the parent scope."""
        if self._scopes:
            self._scopes[-1].discard(self)
            self._enter(self._scopes[:-1])

    def release(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a `ScratchFolder` and return its qualified path."""
    return ScratchFolder(spark, prefix).qualified()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch directories on exit, invalidating DataFrames backed by them."""
    folders: set[ScratchFolder] = set()
    token = _scopes.set((*_scopes.get(), folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in folders:
            folder.release()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="fleetmix-")
