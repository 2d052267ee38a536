"""File system helpers for local, HDFS and object store paths."""

from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so that it resolves identically on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob pattern."""
    return path.translate({ord(char): f"\\{char}" for char in "\\*?[]{},"})


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read Parquet data from literal paths, without glob expansion."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*map(escape_glob, paths), **options)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_files_recursive(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, int, int]]:
    """Yield (path, size, modification time) for each file at or under ``path``, if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    for entry in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        if entry.isDirectory():
            yield from list_files_recursive(spark, entry.getPath().toString())
        else:
            yield entry.getPath().toString(), entry.getLen(), entry.getModificationTime()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder``, which must not already exist, and mark it for deletion on application exit."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_bytes(spark, path, text.encode())


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target`` unless ``target`` exists. Return whether the rename succeeded."""
    fs, hadoop_path = resolve_hadoop_path(spark, target)
    return not fs.exists(hadoop_path) and fs.rename(
        resolve_hadoop_path(spark, source)[1], hadoop_path
    )


def locate_in_task(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a `qualify_path` result to an Arrow file system and path, for use on executors."""
    scheme, rest = path.split(":", 1)
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    arrow_scheme = "s3" if scheme == "s3a" else scheme
    return arrow_fs.FileSystem.from_uri(f"{arrow_scheme}:{quote(rest, safe='/:@')}")
