"""Helper for tracking scratch data in the shared folder."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from provendor.sources.scratch import get_shared_folder


@contextmanager
def new_scratch(spark: SparkSession) -> Iterator[set[Path]]:
    """Yield a set that is populated on exit with the paths of staged tables and checkpoints the block left behind."""
    shared_folder = Path(get_shared_folder(spark))

    def list_scratch_paths() -> set[Path]:
        return {*shared_folder.glob("scratch-*"), *shared_folder.glob("*/rdd-*")}

    existing_paths = list_scratch_paths()
    new_paths = set()
    yield new_paths
    new_paths |= list_scratch_paths() - existing_paths
