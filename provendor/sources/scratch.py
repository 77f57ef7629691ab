"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss.

Each result is owned by the innermost active ``scratch_scope``. On exit, a scope deletes the tables it owns, except
those still referenced by its retained DataFrames, which are transferred to the enclosing scope. A scope only tracks
folders created while it was active, so it can never delete anything else.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from provendor.session import with_settings
from provendor.sources import files

P = ParamSpec("P")

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_current_scope: ContextVar[ScratchScope | None] = ContextVar("scratch", default=None)


class ScratchScope:
    """Tracks the intermediate tables owned by one scope."""

    def __init__(self):
        self._owned: dict[str, SparkSession] = {}
        self._kept: list[DataFrame] = []

    def keep(self, rows: DataFrame) -> DataFrame:
        """Retain ``rows`` so that the DataFrame stays readable after the scope exits."""
        self._kept.append(rows)
        return rows

    def release(self, *active_dfs: DataFrame) -> None:
        """Immediately delete owned tables that are not referenced by a retained DataFrame or by ``active_dfs``."""
        referenced_paths = {
            path
            for df in (*self._kept, *active_dfs)
            for path in _iter_source_locations(df)
        }
        for path in set(self._owned) - referenced_paths:
            if not any(source.startswith(f"{path}/") for source in referenced_paths):
                files.remove_owned_folder(self._owned.pop(path), path)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Track scratch data written in this context, including in ``run_concurrently`` threads. Delete it all on error."""
    scope = ScratchScope()
    parent_scope = _current_scope.get()
    token = _current_scope.set(scope)
    try:
        yield scope
    except BaseException:
        scope._kept.clear()
        raise
    finally:
        _current_scope.reset(token)
        scope.release()
        if parent_scope:
            parent_scope._owned.update(scope._owned)


def releases_scratch(function: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Run the decorated function in its own scratch scope, retaining only the tables that its result references."""

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope() as scope:
            return scope.keep(function(*args, **kwargs))

    return wrapper


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="provendor-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or a new path in the shared folder for a one-off run."""
    return output_dir or f"{get_shared_folder(spark)}/provendor-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new path in the shared folder with the same lifetime as a staged table."""
    return _owned(spark, f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` for reuse, preserving partitioning and sort order."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    for path in _iter_source_locations(checkpointed_df):
        _owned(rows.sparkSession, path)
    return checkpointed_df


def stage(
    rows: DataFrame, partition_by: Sequence[str] = (), bulky: bool = False
) -> DataFrame:
    """Materialize ``rows`` as Parquet, which gives Spark accurate size statistics for join planning.

    If ``bulky`` is set, upstream shuffle files are cleaned up as soon as the write finishes. Otherwise they remain
    until the next garbage collection.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark)
    with with_settings(spark, _SHUFFLE_CLEANUP_SETTINGS if bulky else {}):
        rows.write.options(**_STAGING_WRITE_OPTIONS).parquet(
            path, partitionBy=list(partition_by) or None
        )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors until the context exits. No files remain; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _owned(spark: SparkSession, new_path: str) -> str:
    if scope := _current_scope.get():
        scope._owned[files.qualify_path(spark, new_path)] = spark
    return new_path


def _iter_source_locations(rows: DataFrame) -> Iterator[str]:
    """Yield the folders and checkpoints that a DataFrame reads. Unlike ``inputFiles``, this includes subqueries."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    plan = rows._jdf.queryExecution().analyzed()
    for subplan in [plan, *to_list(plan.subqueriesAll())]:
        for leaf in to_list(subplan.collectLeaves()):
            node_name = leaf.nodeName()
            if node_name == "LogicalRDD" and leaf.rdd().getCheckpointFile().isDefined():
                yield leaf.rdd().getCheckpointFile().get()
            elif (
                node_name == "LogicalRelation"
                and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
            ):
                yield from (
                    path.toString()
                    for path in to_list(leaf.relation().location().rootPaths())
                )
