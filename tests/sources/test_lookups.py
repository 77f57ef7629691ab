"""Test that key pushdown keeps all matching rows and that keyed replicas stay in sync with their base tables."""

from provendor.sources import followed
from provendor.sources.followed import KeyedTableReplica
from provendor.sources.keyed_files import (
    enable_key_pushdown,
    build_key_pushdown_filter,
    write_sorted,
)
from provendor.sources.schemas import RECEIPTS
from tests.support.rows import receipt, values, append_parquet_files
from tests.support.stops import stopped_at


def test_keys_are_not_interpreted_as_sql(spark, out):
    # Synthetic keys that would break or alter a query if not escaped correctly.
    keys = [
        "",
        " ",
        "a'b",
        "a\\",
        "') OR true OR ('",
        "${spark.app.name}",
        "a\nb",
        "é",
        "😀",
        "\0",
        "007",
    ]
    write_sorted(
        spark.createDataFrame([(key,) for key in [*keys, "7", "a", None]], "id string"),
        out,
        ["id"],
    )
    keys_df = spark.createDataFrame(
        [(key,) for key in [*keys, *keys, None]], "id string"
    )
    assert values(
        spark.read.parquet(out).filter(build_key_pushdown_filter(spark, keys_df, "id")),
        "id",
    ) == sorted(keys)
    assert (
        spark.read.parquet(out)
        .filter(build_key_pushdown_filter(spark, keys_df.limit(0), "id"))
        .isEmpty()
    )


def test_keys_beyond_pushdown_limit_pass_filter(spark, out):
    write_sorted(spark.range(20_000), out, ["id"])
    original_conf = spark.conf.getAll
    with enable_key_pushdown(spark):
        actual = values(
            spark.read.parquet(out).filter(
                build_key_pushdown_filter(spark, spark.range(0, 20_000, 4), "id")
            ),
            "id",
        )
    assert actual == [*range(0, 4 * 4096, 4), *range(4 * 4096, 20_000)]
    assert spark.conf.getAll == original_conf


def test_replica_ingests_new_files_and_rebuilds_when_old_files_are_missing(
    spark, tmp_path, out
):
    replica = KeyedTableReplica(spark, out, RECEIPTS, ["po_id"])
    data_dir = append_parquet_files(
        tmp_path / "a",
        {RECEIPTS: [receipt("R1", "P1"), receipt("R1", "P1"), receipt(None, "P1")]},
    )
    replica.catch_up(data_dir)
    replica.catch_up(data_dir)
    assert replica.parts() == [1]

    append_parquet_files(
        tmp_path / "a",
        {RECEIPTS: [receipt("R1", "P1"), receipt("R2", "P2"), receipt("R2", "P2")]},
    )
    with stopped_at(followed, "write_document"):
        replica.catch_up(data_dir)
    replica.catch_up(data_dir)
    assert replica.parts()[0] == 1
    assert values(replica.read(), "receipt_id", "po_id") == [("R1", "P1"), ("R2", "P2")]

    replica.catch_up(
        append_parquet_files(tmp_path / "b", {RECEIPTS: [receipt("R2", "P3")]})
    )
    assert values(replica.read(), "receipt_id", "po_id") == [("R2", "P3")]
