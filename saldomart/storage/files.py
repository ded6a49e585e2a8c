"""File system operations missing from the DataFrame API, for any storage Spark can access."""

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _resolve_fs_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which resolves identically in every session."""
    fs, path = _resolve_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether an existing path is a folder."""
    fs, path = _resolve_fs_and_path(spark, location)
    return fs.getFileStatus(path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _resolve_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def find_max_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the glob match that sorts last, without fetching the rest from the JVM."""
    fs, path = _resolve_fs_and_path(spark, pattern)
    matches = fs.globStatus(path)
    return matches[-1].getPath().getName() if matches else None


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, path = _resolve_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically, or raise ``FileExistsError`` if it already exists."""
    fs, path = _resolve_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.unfinished")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under ``parent`` that is deleted when the Spark application exits."""
    location = f"{parent.rstrip('/')}/saldomart-{uuid.uuid4().hex}"
    fs, path = _resolve_fs_and_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def remove_own_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a folder. Use only for randomly named folders the caller just created."""
    fs, path = _resolve_fs_and_path(spark, location)
    fs.cancelDeleteOnExit(path)
    fs.delete(path, True)


def _resolve_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
