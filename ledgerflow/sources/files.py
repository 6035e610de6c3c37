"""Names and folders on any file system that Spark reads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The Hadoop file system that holds `path`, and the path as its object."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system (local, HDFS or object store)."""
    files, p = file_system(spark, path)
    return files.exists(p)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, sorted."""
    files, p = file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in files.globStatus(p) or ())


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if it doesn't exist."""
    return [p.rsplit("/", 1)[1] for p in matching(spark, f"{folder}/*")]


def file_sizes(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Path and bytes of the files that match a glob pattern, none of which is
    opened.  Names that Spark's readers skip are left out."""
    files, p = file_system(spark, pattern)
    return [(status.getPath().toString(), status.getLen()) for status in files.globStatus(p) or ()
            if status.getPath().getName()[0] not in "_."]


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller wrote in this run."""
    files, p = file_system(spark, path)
    files.delete(p, True)


def move_all_over(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Give finished files their final names (source, target), each in place of
    a file that has it.  Renames wait for the file system, so many run at once."""
    if not moves:
        return
    jvm = spark.sparkContext._jvm
    files, _ = file_system(spark, moves[0][1])
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    path_of = jvm.org.apache.hadoop.fs.Path

    def move(names: tuple[str, str]) -> None:
        source, target = map(path_of, names)
        files.mkdirs(target.getParent())
        context.rename(source, target, options)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(move, moves))
