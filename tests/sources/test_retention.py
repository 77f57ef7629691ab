"""Tests for the retention of daily versions."""

from datetime import date
from pathlib import Path

import pytest

from provendor.sources.retention import (
    RetentionManager,
    list_expired_versions,
    get_retained_versions,
)


def publish_version(retention, day, content=""):
    with retention.new_version(date(2026, 5, day)) as version:
        Path(version, "content").write_text(content)
    return version


def read_retained_contents(spark, folder):
    return {
        day.day: Path(path, "content").read_text()
        for day, path in get_retained_versions(spark, folder).items()
    }


def test_retains_latest_days_and_replaces_same_day_version(spark, out):
    retention = RetentionManager(spark, out, keep=2)
    for day, content in [(1, "a"), (5, "b"), (9, "c"), (9, "d"), (7, "e")]:
        publish_version(retention, day, content)
    assert read_retained_contents(spark, out) == {7: "e", 9: "d"}
    assert len(list(Path(out).iterdir())) == 2
    with pytest.raises(ValueError, match="older than the 2 days"):
        publish_version(retention, 6)


def test_nothing_expires_until_new_version_is_committed(spark, out):
    retention = RetentionManager(spark, out, keep=1)
    first_version = publish_version(retention, 1, "a")
    with pytest.raises(RuntimeError, match="stopped"), retention.new_version(
        date(2026, 5, 2)
    ):
        assert read_retained_contents(spark, out) == {1: "a"}
        raise RuntimeError("stopped")
    assert read_retained_contents(spark, out) == {1: "a"} and list(
        Path(out).iterdir()
    ) == [Path(first_version)]


def test_versions_from_other_writers_expire_but_are_not_deleted(spark, out):
    previous_version = publish_version(RetentionManager(spark, out, keep=1), 1)
    unmanaged_dir = Path(out, "v00000002")
    unmanaged_dir.mkdir()
    retention = RetentionManager(spark, out, keep=1)
    owned_version = publish_version(retention, 2)
    publish_version(retention, 3, "c")
    assert read_retained_contents(spark, out) == {3: "c"}
    assert (
        Path(previous_version, "content").exists()
        and unmanaged_dir.exists()
        and not Path(owned_version).exists()
    )
    assert list_expired_versions(spark, out) == [previous_version]
