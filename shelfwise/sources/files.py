"""Looking up paths on whatever file system Spark reads them from."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: CSV that keeps every text as it is: quotes are doubled, outer white space stays, quoted values may hold
#: line breaks, and an empty text is written in quotes while a missing one is not.  Written files are compressed,
#: since daily tables take many times their size as plain text; plain files are read as well.
CSV_OPTIONS = {
    "header": True,
    "compression": "gzip",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
#: For reading: unless missing values have a name of their own, an empty text in quotes counts as missing, too.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0"}


def _opened(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at `path`."""
    fs, p = _opened(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` is one file."""
    fs, p = _opened(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    fs, p = _opened(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def content_tag(spark: SparkSession, paths: list[str]) -> str:
    """A short name for the files at `paths`: another one as soon as a file is added, removed or written again.

    Spark lists the files and reads none of them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    found = files.selectExpr("xxhash64(path, modificationTime, length) AS file")
    row = found.selectExpr("bit_xor(file) AS mixed", "sum(file & 4294967295) AS total").first()
    return f"{(row['mixed'] or 0) & (2**64 - 1):016x}{(row['total'] or 0) & (2**32 - 1):08x}"


def full_path(spark: SparkSession, path: str) -> str:
    """`path` with its file system's name, from the root: one spelling for each place."""
    fs, p = _opened(spark, path)
    return fs.makeQualified(p).toString()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has just written itself."""
    fs, p = _opened(spark, path)
    fs.delete(p, True)
