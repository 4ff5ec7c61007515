"""Folder operations on Spark's configured Hadoop file system. None of them deletes data."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, resolved against Spark's default file system."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        child.getPath().getName() for child in filesystem.listStatus(hadoop_path)
    )


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Move a folder to ``destination``, which must not already exist."""
    filesystem, destination_path = _resolve_path(spark, destination)
    if filesystem.exists(destination_path):
        raise FileExistsError(destination)
    filesystem.mkdirs(destination_path.getParent())
    if not filesystem.rename(_resolve_path(spark, source)[1], destination_path):
        raise OSError(f"Could not rename {source} to {destination}.")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
