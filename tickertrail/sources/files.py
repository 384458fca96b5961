"""File and directory operations missing from the DataFrame API, for any Hadoop file system."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Forces the _SUCCESS marker that `is_write_complete` relies on, regardless of cluster defaults.
MARK_COMPLETE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Directories this process has created and not yet deleted. It must not delete any others.
_owned_folders: set[str] = set()


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    # Join the paths in the JVM, because one Py4J call per entry costs more than the listing itself.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory, failing if ``new_path`` already exists."""
    fs, src_path = _resolve_hadoop_path(spark, path)
    _, dst_path = _resolve_hadoop_path(spark, new_path)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {path} to {new_path}")
    _owned_folders.discard(path)


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted on application exit."""
    path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
    make_folder(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _owned_folders.add(path)
    return path


def keep_as(spark: SparkSession, temporary_folder: str, path: str) -> None:
    """Atomically rename a `make_temporary_folder` directory to ``path`` and make it permanent."""
    rename(spark, temporary_folder, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, temporary_folder)
    fs.cancelDeleteOnExit(hadoop_path)
    _owned_folders.add(path)


def is_owned_folder(path: str) -> bool:
    """Return whether this process created ``path`` or its immediate parent directory."""
    return path in _owned_folders or path.rpartition("/")[0] in _owned_folders


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made. Any other path is refused."""
    if not is_owned_folder(path):
        raise ValueError(f"{path} is not a folder that this run has made")
    _owned_folders.discard(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
