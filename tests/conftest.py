"""Shared fixtures for the Spark session and test data directories."""

import pytest

from provendor.sources.schemas import BASE_TABLES, EXPORT_LINES, ORDER_UPDATES
from tests.support.messy import generate_messy_tables
from tests.support.rows import append_parquet_files
from tests.support.session import get_sample_data_dir, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_rows():
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy_rows):
    return append_parquet_files(tmp_path_factory.mktemp("messy"), messy_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = dict.fromkeys((*BASE_TABLES, ORDER_UPDATES, EXPORT_LINES), ())
    return append_parquet_files(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
