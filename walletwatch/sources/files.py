"""Small-file operations on any Hadoop-compatible file system."""

import errno
import os
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Error codes indicating that a mounted file system does not support hard links.
HARD_LINK_UNSUPPORTED_ERRNOS = (errno.EPERM, errno.ENOSYS, errno.EOPNOTSUPP)


def join(base_path: str, *parts: str) -> str:
    """Append `parts` to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, valid from any working directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is not a directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names in `directory` that match a glob, or an empty list if the directory is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, join(directory, pattern))
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file with the same guarantees as `create_bytes`."""
    create_bytes(spark, path, text.encode())


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, raising FileExistsError if it already exists."""
    file_system, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    is_published = _publish_if_absent(file_system, temp_path, target_path)
    file_system.delete(temp_path, False)
    if not is_published:
        raise FileExistsError(f"{path} was written by another run in the meantime")


def _publish_if_absent(
    file_system: JavaObject, temp_path: JavaObject, target_path: JavaObject
) -> bool:
    """Publish `temp_path` at `target_path` unless the target exists, and return whether it succeeded.

    An HDFS rename never overwrites, but a rename on a mounted file system can, so a hard link is tried there first.
    """
    if file_system.getUri().getScheme() == "file":
        try:
            os.link(
                *(
                    file_system.makeQualified(path).toUri().getPath()
                    for path in (temp_path, target_path)
                )
            )
            return True
        except FileExistsError:
            return False
        except OSError as error:
            if error.errno not in HARD_LINK_UNSUPPORTED_ERRNOS:
                raise
    return not file_system.exists(target_path) and file_system.rename(
        temp_path, target_path
    )


def remove(spark: SparkSession, temp_dir: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    file_system, hadoop_path = _get_fs_and_path(spark, temp_dir)
    file_system.delete(hadoop_path, True)


def create_temp_folder(spark: SparkSession, temp_dir: str) -> None:
    """Create a scratch directory that is deleted when the application exits."""
    file_system, hadoop_path = _get_fs_and_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
