"""Tests for versioned output, upserts and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from provendor.sources.schemas import ORDERS, SUPPLIERS, TableSpec
from provendor.sources.scratch import checkpoint, get_shared_folder, stage
from provendor.sources.tables import Tables, require_tables, write_table
from provendor.sources.upserts import UpsertTable
from provendor.sources.versions import require_current_version, new_version
from tests.support.rows import create_df, index_by_key, supplier, values

COUNTS_SPEC = TableSpec("counts", {"key": "bigint", "value": "bigint"})


def counts(spark, pairs):
    return create_df(
        spark,
        COUNTS_SPEC,
        [{"key": key, "value": value} for key, value in pairs.items()],
    )


def publish_supplier_version(spark, folder, supplier_id, stop=False):
    with new_version(spark, folder) as version:
        write_table(
            create_df(spark, SUPPLIERS, [supplier(supplier_id)]), version, SUPPLIERS
        )
        if stop:
            raise InterruptedError


def test_only_committed_version_becomes_current(spark, out):
    with pytest.raises(FileNotFoundError):
        require_current_version(spark, out)
    publish_supplier_version(spark, out, "first")
    with pytest.raises(InterruptedError):
        publish_supplier_version(spark, out, "stopped", stop=True)
    previous_snapshot = Tables.read(spark, out)
    publish_supplier_version(spark, out, "second")
    assert values(previous_snapshot.suppliers, "supplier_id") == ["first"]
    assert values(Tables.read(spark, out).suppliers, "supplier_id") == ["second"]


def test_error_lists_all_missing_tables(spark, out):
    with pytest.raises(FileNotFoundError, match="suppliers, purchase_orders"):
        require_tables(spark, out, [SUPPLIERS, ORDERS])


def test_read_returns_latest_upsert_per_key(spark, out):
    table = UpsertTable(spark, out, COUNTS_SPEC)
    assert table.read().isEmpty()
    for pairs in ({1: 1, 2: 2, 3: 3}, {2: 20, 4: 40}, {2: None, 5: 50}):
        table.upsert(counts(spark, pairs))
    assert index_by_key(
        UpsertTable(spark, out, COUNTS_SPEC).read(), "key", "value"
    ) == {1: 1, 2: None, 3: 3, 4: 40, 5: 50}
    assert index_by_key(
        table.read(only=counts(spark, {1: 0, 4: 0, 9: 0})), "key", "value"
    ) == {1: 1, 4: 40}


def test_failed_upsert_leaves_table_unchanged(spark, out):
    table = UpsertTable(spark, out, COUNTS_SPEC)
    table.replace(counts(spark, {1: 1}))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(8).selectExpr(
                "id AS key", "if(id = 7, raise_error('lost'), 0L) AS value"
            )
        )
    table.upsert(counts(spark, {2: 2}))
    assert index_by_key(table.read(), "key", "value") == {1: 1, 2: 2}


@pytest.mark.parametrize(("size", "keeps_snapshot"), [(50_000, True), (3, False)])
def test_compaction_rewrites_snapshot_only_when_upserts_are_comparable_in_size(
    spark, out, size, keeps_snapshot
):
    table = UpsertTable(spark, out, COUNTS_SPEC, max_upserts=3)
    expected = dict.fromkeys(range(size), 0)
    table.replace(counts(spark, expected))
    for batch_id in range(1, 5):
        expected |= {0: batch_id, batch_id: batch_id}
        table.upsert(counts(spark, {0: batch_id, batch_id: batch_id}))
    assert len(table.parts()) <= 3
    assert (table.parts()[0] == 1) == keeps_snapshot
    assert index_by_key(table.read(), "key", "value") == expected


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in stage(spark.range(5)).inputFiles())
    checkpointed_df = checkpoint(spark.range(5))
    assert any(Path(checkpoint_dir).glob("**/rdd-*"))
    assert checkpointed_df.count() == 5


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
