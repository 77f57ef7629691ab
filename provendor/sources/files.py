"""File utilities built on the Hadoop FileSystem API, so that they work on any storage Spark can read."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme of the file system Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint of a file or folder that changes when its content is replaced or appended to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}: {summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified_at}"


def list_data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Recursively list the non-hidden files at ``path``, mapping each to its size and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    data_files = {}
    for status in fs.listStatus(hadoop_path):
        uri = status.getPath().toString()
        metadata = f"{status.getLen()} bytes, modified {status.getModificationTime()}"
        if not uri.rpartition("/")[2].startswith(("_", ".")):
            data_files |= (
                list_data_files(spark, uri) if status.isDirectory() else {uri: metadata}
            )
    return data_files


def create_file(spark: SparkSession, path: str, content: str = "") -> None:
    """Create a small text file, raising an error if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode("utf-8"))
    finally:
        stream.close()


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Only pass a folder that the caller named and created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
