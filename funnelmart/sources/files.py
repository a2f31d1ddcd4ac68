"""File system helpers built on the Hadoop FileSystem API, so they work with any path Spark can read."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            _get_java_class(spark, "org.apache.commons.io.IOUtils").toByteArray(stream)
        )


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the relative paths under ``folder`` that match a glob pattern."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_dir}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return []
    # Fetch the listing as a single "{path,path}" string to avoid one Py4J call per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{listing[1:-1]}".split(f",{qualify_path(spark, folder)}/")[1:]


def pieces(spark: SparkSession, path: str) -> list[str]:
    """List a directory's data files in order (``part-9`` before ``part-10``), or return ``[path]`` for a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        return [path]
    file_names = sorted(find(spark, path, "[!._]*"), key=lambda name: (len(name), name))
    return [f"{path}/{name}" for name in file_names]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the file's name, size and modification time for change detection."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{hadoop_path.getName()}:{status.getLen()}@{status.getModificationTime()}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Move any remaining data files from ``source`` into ``target``, in one rename if ``target`` does not exist."""
    file_names = find(spark, source, "[!._]*")
    if file_names and not exists(spark, target):
        make_folder(spark, target.rpartition("/")[0])
        move(spark, source, target)
    else:
        for name in file_names:
            move(spark, f"{source}/{name}", f"{target}/{name}")


def remove(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory created by the current job."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)
