"""Tests for exporting the location table to CSV and loading it from CSV."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from placewright import plans
from placewright.schemas import LOCATION_SCHEMA, LOCATION_COLUMNS, LOCATION_COMMENT
from placewright.sources.csv_files import HEADER, read_records
from placewright.sources.workspace import Workspace
from tests.support import add_rows, answered, collect_by_key, location

# Synthetic values that cover CSV edge cases.
TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    ",",
    "\\",
    '\\"',
    "a\nb",
    "\n\n",
    'a\r\n"b",\n',
    "\U0001f3e0",
    "x\n" * 3000,
]


def test_csv_round_trip_is_lossless(spark, configure, settings, tmp_path):
    # Use small input splits so that records cross split boundaries.
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    typed_row = answered(
        "typed",
        latitude=Decimal("-0.000001"),
        longitude=Decimal(0),
        load_dttm=datetime(2024, 3, 10, 2, 30, 0, 120),
        partial_match=False,
        location_type='{"types": "ROOFTOP"}',
        enrichment_api_response='[\n {"a": "\\""}\n]',
    )
    rows = [
        typed_row,
        *[location(f"key {i}", location=text) for i, text in enumerate(TEXTS)],
    ]
    data_dir = add_rows(tmp_path / "data", ref_location=rows)

    plans.export_location_csv(spark, data_dir, settings)
    (export_dir,) = (Path(settings.work_dir) / "exports" / "location_csv").iterdir()
    file_contents = [path.read_bytes() for path in export_dir.glob("part-*")]
    assert file_contents and all(
        content.startswith(HEADER.encode() + b"\n") for content in file_contents
    )

    loaded_df = plans.load_location_csv(
        spark, data_dir, replace(settings, csv_files=str(export_dir))
    )
    assert collect_by_key(loaded_df, LOCATION_COLUMNS) == collect_by_key(
        spark.createDataFrame(rows, LOCATION_SCHEMA), LOCATION_COLUMNS
    )


def test_empty_export_includes_header(spark, settings, tmp_path):
    plans.export_location_csv(spark, add_rows(tmp_path, ref_location=[]), settings)
    assert [path.read_text() for path in Path(settings.work_dir).rglob("part-*")] == [
        HEADER + "\n"
    ]


def test_load_overwrites_table_and_quarantines_with_file_line_and_reason(
    spark, settings, tmp_path
):
    data_dir = add_rows(tmp_path / "data", ref_location=[location("earlier")])
    empty_fields = "," * 42
    lines = [
        HEADER,
        f'a,"two\nlines",True{empty_fields}',
        f"a,again,True{empty_fields}",
        f"b,x,maybe{empty_fields}",
        f",x,True{empty_fields}",
        "c,x",
    ]
    (tmp_path / "old.csv").write_bytes("\r\n".join(lines).encode())
    load_settings = replace(
        settings, csv_files=str(tmp_path / "old.csv"), catalog_table="loaded_locations"
    )

    plans.compact_location_table(spark, data_dir, load_settings)
    assert collect_by_key(
        plans.load_location_csv(spark, data_dir, load_settings), "location"
    ) == {"a": "two\nlines"}
    assert collect_by_key(spark.table("loaded_locations"), "location") == {
        "a": "two\nlines"
    }
    assert spark.table("loaded_locations").columns == LOCATION_COLUMNS
    assert spark.catalog.getTable("loaded_locations").description == LOCATION_COMMENT

    quarantine = Workspace(spark, data_dir, load_settings).quarantine("location_csv")
    rejected_df = quarantine.read("file_name string, line_id long, reason string")
    assert {
        (Path(row.file_name).name, row.line_id, row.reason)
        for row in rejected_df.collect()
    } == {
        ("old.csv", 4, "repeated_key"),
        ("old.csv", 5, "bad_value:enrichment_enabled"),
        ("old.csv", 6, "null_key"),
        ("old.csv", 7, "field_count"),
    }


def test_stray_or_unclosed_quote_does_not_corrupt_other_records(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 40,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    # Synthetic records, some of them malformed.
    records_by_file = {
        "first.csv": [
            '"\n",flips twice',
            'a,5" Pipe Rd',
            "b",
            'c,"cut short',
            "d",
            '"e","two\nlines"',
            '"',
        ],
        "second.csv": [
            "f,plain",
            'g,"one\n\n""two""\n",x,"three\nfour"',
            'h,"never closed',
            "i,plain",
            'j,""',
        ],
    }
    for file_name, records in records_by_file.items():
        (tmp_path / file_name).write_text("\n".join(records))
    actual_rows = read_records(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row.csv_record for row in actual_rows] == records_by_file[
        "first.csv"
    ] + records_by_file["second.csv"]


def test_load_fails_when_record_exceeds_max_length(spark, tmp_path):
    (tmp_path / "long.csv").write_text('a\nb,"' + "line\n" * 100 + '"')
    with pytest.raises(PySparkException, match="record at line 2"):
        read_records(spark, str(tmp_path), longest_record=200)
