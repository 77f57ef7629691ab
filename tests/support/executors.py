"""Helper for simulating executor loss."""

from pyspark.sql import SparkSession


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and unregister all shuffle output."""
    for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
        rdd.unpersist(True)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
