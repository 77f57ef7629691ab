"""Atomic publishing of versioned output, so that readers never see partial writes.

A job writes to a new numbered subfolder of its output folder and commits it by writing a completion marker. Readers use
the highest complete version, so an interrupted job leaves the previous version current. Nothing is overwritten, renamed
or deleted, which also suits object stores. Each output folder supports only one writer at a time.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from provendor.sources import files

_log = logging.getLogger(__name__)

_VERSION_GLOB = "v" + "[0-9]" * 8
_COMPLETION_MARKER = "_COMPLETE"


def is_complete(spark: SparkSession, version: str) -> bool:
    """Return whether a version has a completion marker."""
    return files.exists(spark, f"{version}/{_COMPLETION_MARKER}")


def mark_complete(spark: SparkSession, version: str) -> None:
    """Commit a version by writing its completion marker."""
    files.create_file(spark, f"{version}/{_COMPLETION_MARKER}")


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """List all version paths, including incomplete versions, oldest first."""
    return [
        f"{folder}/{name}" for name in files.list_names(spark, folder, _VERSION_GLOB)
    ]


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest version, complete or not, or None if there are no versions."""
    return max(list_versions(spark, folder), default=None)


def find_current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or None if nothing has been published."""
    return next(
        (
            version
            for version in reversed(list_versions(spark, folder))
            if is_complete(spark, version)
        ),
        None,
    )


def require_current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the current version, or raise ``FileNotFoundError`` if nothing has been published."""
    version = find_current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return version


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the next version, numbered after all existing versions, including incomplete ones."""
    latest = find_latest_version(spark, folder)
    return version_path(folder, parse_version_number(latest) + 1 if latest else 1)


def version_path(folder: str, number: int) -> str:
    """Return the path for the given version number."""
    return f"{folder}/v{number:08d}"


def parse_version_number(version: str) -> int:
    """Extract the version number from a version path."""
    return int(version.rpartition("/v")[2])


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version folder to write to, and commit it if the context exits without an error."""
    version = next_version_path(spark, folder)
    yield version
    mark_complete(spark, version)
    _log.info("Published %s", version)
