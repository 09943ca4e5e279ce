"""Tests for loading CSV files from disk, checked against a sequential reference parser.

The film data is synthetic, and many records are intentionally malformed.
"""

import random
import re
from datetime import date

import pytest
from pyspark.errors import PySparkException

from marquee import cli
from marquee.plans.deliveries import load_sheet_files
from marquee.plans.releases import read_sheet, require_valid_dates
from marquee.sources.csv_files import read_csv
from marquee.sources.csv_records import CsvFiles
from marquee.sources.inputs import read_path
from tests.odd_tables import FILM_HEADER
from tests.support import assert_rows_equal, connect_duckdb, settings

CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*)'
SAMPLE_CSV = "\r\n".join(
    [
        FILM_HEADER,
        '1,a,"Two\r\n\r\n""lines""",2020-1-5,War,Eli,"Ana,\nBo",10,,,,,,',
        '2,b,"Lost quote,2020-01-05,War,Eli,Ana,20,,,,,,',
        "",
        "3,c,Whole,2021-1-1,War,NA,Bo,30,,,,,,",
        "4,d,Cut,2021-1-1,War,Eli,Bo,4",
        "5,e,Word,2021-1-1,War,Eli,Bo,lots,,,,,,",
        "6,f,Late,2021-2-30,War,Eli,Bo,60,,,,,,",
    ]
)


def parse_records_sequentially(text, width):
    """Yield the starting line number, line count and text of each record."""
    record_pattern = re.compile(
        rf"({CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{width - 1}}})\r?\n"
    )
    line_pattern = re.compile(r"(.*?)\r?\n")
    position, line_no = text.index("\n") + 1, 2
    while position < len(text):
        match = record_pattern.match(text, position) or line_pattern.match(
            text, position
        )
        if match[1]:
            yield line_no, match[0].count("\n"), match[1]
        position = match.end()
        line_no = line_no + match[0].count("\n")


def read_source_files(data_dir):
    sql = "SELECT file_name, string_agg(line_text || chr(10), '' ORDER BY line_id) FROM release_lines GROUP BY 1"
    return dict(connect_duckdb(data_dir).sql(sql).fetchall())


@pytest.fixture
def sheet(tmp_path):
    (tmp_path / "sheet.csv").write_text(SAMPLE_CSV, encoding="utf-8-sig", newline="")
    return str(tmp_path / "sheet.csv")


def test_malformed_records_do_not_affect_valid_records(spark, sheet, tmp_path):
    assert (
        cli.main(["load-sheet", "--input", sheet, "--output", f"{tmp_path}/out"]) == 0
    )
    table_names = ("records", "quarantine", "status_counts")
    records_df, quarantine_df, status_counts_df = (
        read_path(spark, f"{tmp_path}/out/{name}") for name in table_names
    )
    assert_rows_equal(
        records_df.select(
            "file_name",
            "line_no",
            "line_count",
            "title",
            "release_date",
            "director",
            "cast_list",
        ),
        [
            (
                "sheet.csv",
                2,
                4,
                'Two\r\n\r\n"lines"',
                date(2020, 1, 5),
                "Eli",
                "Ana,\nBo",
            ),
            ("sheet.csv", 8, 1, "Whole", date(2021, 1, 1), None, "Bo"),
        ],
    )
    expected_rejections = [
        (6, "bad_shape", "2"),
        (9, "bad_shape", "4"),
        (10, "bad_number", "5"),
        (11, "bad_date", "6"),
    ]
    assert_rows_equal(
        quarantine_df.selectExpr("line_no", "status", "left(line_text, 1)"),
        expected_rejections,
    )
    assert_rows_equal(
        status_counts_df,
        [("ok", 2), ("bad_shape", 2), ("bad_number", 1), ("bad_date", 1)],
    )


def test_strict_load_reports_malformed_date_and_writes_nothing(spark, sheet, tmp_path):
    with pytest.raises(ValueError, match="'2021-2-30' in sheet.csv at line 11"):
        load_sheet_files(spark, sheet, f"{tmp_path}/out", strict_dates=True)
    assert not (tmp_path / "out").exists()


def test_read_sheet_quarantines_records_that_fail_read_csv(spark, sheet, tmp_path):
    films_df = read_sheet(spark, sheet, f"{tmp_path}/quarantine")
    assert_rows_equal(
        films_df.select("row_id", "box_office_opening_day"),
        [(2, 10.0), (8, 30.0), (11, 60.0)],
    )
    assert_rows_equal(
        read_path(spark, f"{tmp_path}/quarantine").select("line_no"),
        [(6,), (9,), (10,)],
    )
    with pytest.raises(PySparkException, match="2021-2-30"):
        require_valid_dates(films_df)
    with pytest.raises(
        ValueError, match="2 unreadable records, first in sheet.csv at line 6"
    ):
        read_csv(spark, sheet)


def test_large_file_with_unbalanced_quotes_is_parsed_across_partitions(spark, tmp_path):
    rng = random.Random(5)
    lines = [
        'a,"b',
        '","',
        '","',
        'c"',
        '",d',
        '"',
        '""',
        "e,f",
        '"g,h",i',
        "",
        "",
        "j",
        'k""l',
        'm"n"',
        "o\rp",
    ]
    files = {
        name: "x,y\n"
        + "".join(
            rng.choice(lines) + rng.choice(["\n", "\r\n"]) for _ in range(line_count)
        )
        for name, line_count in {
            "large +1 %é.csv": 6000,
            "small.csv": 30,
            "bare.csv": 0,
        }.items()
    }
    files["long.csv"] = 'x,y\n"' + "z\n" * 1000 + '",z\n'
    for name, text in files.items():
        (tmp_path / name).write_text(text, newline="")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        assert (
            spark.read.text(str(tmp_path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 8
        )
        csv_files = CsvFiles.read(spark, str(tmp_path))
    expected = [
        (name, *record)
        for name, text in files.items()
        for record in parse_records_sequentially(text, 2)
    ]
    assert_rows_equal(csv_files.records(2).drop("line_id"), expected)


def test_every_sample_record_is_loaded_or_quarantined(spark, medium_data, tmp_path):
    (tmp_path / "in").mkdir()
    files = read_source_files(medium_data)
    for name, text in files.items():
        (tmp_path / "in" / name.replace("/", "-")).write_text(text, newline="")
    loaded_count = read_sheet(spark, f"{tmp_path}/in", f"{tmp_path}/quarantine").count()
    rejected_count = read_path(spark, f"{tmp_path}/quarantine").count()
    assert loaded_count + rejected_count == sum(
        1 for text in files.values() for _ in parse_records_sequentially(text, 14)
    )
    assert loaded_count > 10 * rejected_count > 0
