"""File operations not covered by DataFrame readers and writers, for any Hadoop-compatible file system."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

# Write options that enable the _SUCCESS marker, which is_complete relies on. Some clusters disable it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents, if they are missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in ``folder``, if it exists, in descending order. Names are fetched lazily from the JVM."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/*")
    for status in reversed(fs.globStatus(pattern)):
        yield status.getPath().getName()


def list_files(spark: SparkSession, *paths: str, pattern: str = "*") -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modificationTime`` of data files without opening them."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(list(paths)).select("path", "length", "modificationTime")


def files_signature(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes whenever a data file at or under ``paths`` is added, removed or rewritten."""
    files = list_files(spark, *paths)
    return "{}:{}".format(
        *files.agg(count("*"), bit_xor(xxhash64(*files.columns))).first()
    )


def change_suffix(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename newly written part files in ``folder`` so their extension matches their actual format."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/part-*{old_suffix}")
    for status in fs.globStatus(pattern):
        part = status.getPath()
        if not fs.rename(
            part,
            _get_fs_and_path(
                spark, part.toString().removesuffix(old_suffix) + new_suffix
            )[1],
        ):
            raise OSError(f"Could not rename {part.toString()}.")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
