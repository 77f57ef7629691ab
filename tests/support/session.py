"""Spark session setup and sample data paths for tests."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from provendor.session import build_session


def start_session(scratch_dir: Path) -> SparkSession:
    """Start a small local session with its files in ``scratch_dir`` and a machine-independent core count."""
    spark_conf = {
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Spread even small inputs across multiple partitions so that partition boundary bugs are caught.
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    spark = build_session(f"local[{os.environ.get('TEST_CORES', 4)}]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
