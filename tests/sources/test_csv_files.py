"""Tests for reading and writing CSV files. The malformed values are synthetic test data."""

import csv
from datetime import date

import pytest

from provendor.plans.reports.suppliers import supplier_kpi_sheet
from provendor.sources.csv_files import read_csv, write_csv
from provendor.sources.schemas import COMMUNICATIONS, FORECASTS, SUPPLIERS
from provendor.sources.tables import Tables, read_table
from tests.support.messy import EDGE_CASE_STRINGS
from tests.support.rows import create_df, index_by_key, supplier, values


def test_strings_round_trip_and_empty_strings_become_null(spark, out):
    rows = [
        supplier(f"{text}{index}", name=text)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    write_csv(create_df(spark, SUPPLIERS, rows), out)
    expected = {row["supplier_id"]: row["name"] or None for row in rows}
    assert (
        index_by_key(read_csv(spark, out, SUPPLIERS), "supplier_id", "name") == expected
    )


def test_numbers_round_trip_without_scientific_notation(spark, tmp_path, out):
    numbers = [
        -1e21,
        -0.0005,
        0.0,
        5e-324,
        1.2345e-7,
        0.1 + 0.2,
        9_999_999.5,
        1e7,
        138202354.26,
        1.7e308,
    ]
    write_csv(
        create_df(
            spark,
            SUPPLIERS,
            [supplier(baseline_price_index=number) for number in numbers],
        ),
        out,
    )
    assert values(read_csv(spark, out, SUPPLIERS), "baseline_price_index") == numbers
    assert not any("E" in path.read_text() for path in tmp_path.glob("out/*.csv"))


def test_columns_match_by_name_and_only_missing_columns_use_defaults(spark, tmp_path):
    (tmp_path / "communications.csv").write_text(
        "priority,extra,comm_id\n,x,M1\nHigh,y,M2\n"
    )
    communications = Tables.read(spark, str(tmp_path)).communications
    assert communications.columns == list(COMMUNICATIONS.columns)
    expected = {"M1": (None, "No", None), "M2": ("High", "No", None)}
    assert (
        index_by_key(communications, "comm_id", "priority", "resolved", "channel")
        == expected
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    csv_dir = tmp_path / "with spaces" / "suppliers.csv"
    csv_dir.mkdir(parents=True)
    contents = [
        "supplier_id,name\nS1,One\n",
        "is_active,name,supplier_id\n0,Two,S2\n",
        "supplier_id,name\nS3,name\n",
    ]
    for index, content in enumerate([*contents, ""]):
        (csv_dir / f"part {index}.csv").write_text(content)
    actual = index_by_key(
        read_csv(spark, str(csv_dir), SUPPLIERS), "supplier_id", "name", "is_active"
    )
    assert actual == {"S1": ("One", 1), "S2": ("Two", 0), "S3": ("name", 1)}


@pytest.mark.parametrize("others", [0, 2])
@pytest.mark.parametrize("records", ["S1,One\nS2,Two\n", "S1,name\n"])
def test_header_with_no_schema_columns_raises_with_or_without_valid_files(
    spark, tmp_path, others, records
):
    (tmp_path / "odd one.csv").write_text(f"SUPPLIER_ID,NAME\n{records}")
    for index in range(others):
        (tmp_path / f"{index}.csv").write_text(f"supplier_id,name\nS{index},Fine\n")
    with pytest.raises(ValueError, match="odd one.csv names no column of suppliers"):
        read_csv(spark, str(tmp_path), SUPPLIERS)


@pytest.mark.parametrize(
    "text", ["2025-02-30", "45123", "2025", "2025-03", "2025-03-04 junk"]
)
def test_malformed_date_is_null_unless_strict(spark, tmp_path, text):
    (tmp_path / "communications.csv").write_text(
        f"comm_id,comm_date\nM1,{text}\nM2,2025-02-28\nM3,\n"
    )
    assert values(read_table(spark, str(tmp_path), COMMUNICATIONS), "comm_date") == [
        None,
        None,
        date(2025, 2, 28),
    ]
    with pytest.raises(Exception, match=f"Unreadable date in comm_date: {text}"):
        read_table(spark, str(tmp_path), COMMUNICATIONS, strict=True).collect()


def test_missing_file_raises_unless_optional(spark, out):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, out, FORECASTS)
    empty_df = read_csv(spark, out, FORECASTS, optional=True)
    assert empty_df.dtypes == list(FORECASTS.columns.items())
    assert empty_df.isEmpty()
