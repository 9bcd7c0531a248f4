"""File operations that the DataFrame API lacks, implemented with Spark's Hadoop FileSystem."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    # Bypass local checksums: they are stored in sidecar files, so a read during a write would fail verification.
    if file_system.getUri().getScheme() == "file" and (
        child_file_systems := file_system.getChildFileSystems()
    ):
        file_system = child_file_systems[0]
    return file_system, hadoop_path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small binary file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """List the values of a table's `column=VALUE` partition folders in ascending order, without reading data."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{path}/{column}=*")
    values = (
        folder.getPath().getName().removeprefix(f"{column}=")
        for folder in file_system.globStatus(pattern) or []
    )
    return sorted(map(int, values))


def get_first_file_name(spark: SparkSession, folder: str) -> str:
    """Return a folder's first Parquet file name, or an empty string if it has none. Spark never reuses file names."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/*.parquet")
    files = file_system.globStatus(pattern)
    return files[0].getPath().getName() if files else ""


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def unique_path(parent: str, purpose: str) -> str:
    """Return a unique path under `parent`, using `purpose` as the name prefix."""
    return f"{parent}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete only that folder on exit."""
    path = unique_path(parent, purpose)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
