"""Helpers for marker files and file listings on any Hadoop-compatible file system."""

import hashlib

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative one against its own directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def rename_no_overwrite(spark: SparkSession, src: str, dst: str) -> None:
    """Move a fully written file to ``dst`` with a single rename. Fail if ``dst`` already exists."""
    fs, dst_path = _get_fs_and_path(spark, dst)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(_get_fs_and_path(spark, src)[1], dst_path):
        raise FileExistsError(dst)


def fingerprint(spark: SparkSession, *locations: str) -> str:
    """Return a digest that changes when files under the locations are added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(locations))
    )
    checksum_df = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return hashlib.sha256(repr(tuple(checksum_df.collect()[0])).encode()).hexdigest()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
