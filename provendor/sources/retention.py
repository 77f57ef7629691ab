"""Retention for versions keyed by date, keeping only the most recent dates.

Each complete version has a manifest of the versions retained when it was published, including itself. The latest
manifest is authoritative, so publishing one date and expiring others is atomic, and an interrupted run changes nothing.

A ``RetentionManager`` only deletes expired versions that it wrote itself. Other versions may belong to another writer
or still have readers. They are left in place, and ``list_expired_versions`` reports them for the folder's owner.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

from provendor.sources import files
from provendor.sources.json_files import load_document, write_document
from provendor.sources.versions import (
    list_versions,
    find_current_version,
    new_version,
    parse_version_number,
    version_path,
)

_log = logging.getLogger(__name__)

_RETAINED_VERSIONS_FILE = "kept_versions.json"


def get_retained_versions(spark: SparkSession, folder: str) -> dict[date, str]:
    """Return the current version path for each retained date, oldest first."""
    current = find_current_version(spark, folder)
    manifest = (
        load_document(spark, f"{current}/{_RETAINED_VERSIONS_FILE}")
        if current and files.exists(spark, f"{current}/{_RETAINED_VERSIONS_FILE}")
        else {}
    )
    return {
        date.fromisoformat(day): version_path(folder, number)
        for day, number in sorted(manifest.items())
    }


def list_expired_versions(spark: SparkSession, folder: str) -> list[str]:
    """List versions that are no longer retained, including incomplete ones superseded by a later version."""
    retained = set(get_retained_versions(spark, folder).values())
    candidates = (
        path
        for path in list_versions(spark, folder)
        if retained and path < max(retained) and path not in retained
    )
    return [
        path
        for path in candidates
        if files.exists(spark, f"{path}/{_RETAINED_VERSIONS_FILE}")
    ]


class RetentionManager:
    """Publishes versions in ``folder`` and retains those for the ``keep`` most recent dates."""

    def __init__(self, spark: SparkSession, folder: str, keep: int):
        if keep < 1:
            raise ValueError("At least one version must be kept")
        self.spark = spark
        self.folder = folder
        self.keep = keep
        self._written: set[str] = set()

    @contextmanager
    def new_version(self, day: date) -> Iterator[str]:
        """Yield a new version folder to write to. On success, it replaces any existing version for ``day``."""
        existing = get_retained_versions(self.spark, self.folder)
        retained_days = sorted({*existing, day})[-self.keep :]
        if day not in retained_days:
            raise ValueError(f"{day} is older than the {self.keep} days that are kept")
        try:
            with new_version(self.spark, self.folder) as version:
                manifest = {
                    str(d): parse_version_number({**existing, day: version}[d])
                    for d in retained_days
                }
                # Write before claiming ownership: this fails if another writer has taken the same version number.
                write_document(
                    self.spark, f"{version}/{_RETAINED_VERSIONS_FILE}", manifest
                )
                self._written.add(version)
                yield version
        finally:
            self._remove_own_expired()
        if expired := list_expired_versions(self.spark, self.folder):
            _log.warning(
                "Earlier runs left versions that have expired and can be removed: %s",
                ", ".join(expired),
            )

    def _remove_own_expired(self) -> None:
        for version in self._written - set(
            get_retained_versions(self.spark, self.folder).values()
        ):
            files.remove_owned_folder(self.spark, version)
            self._written.remove(version)
