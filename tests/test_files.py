"""Tests for file sources and sinks. All input files, including malformed lines, are synthetic."""

import pyarrow.parquet as pq
import pytest
from oddspend.sources.landing import read_landing_folder
from oddspend.sources.raw_logs import scan_logs
from oddspend.sources.sinks import ARCHIVE_DIR, write_table
from oddspend.sources.text_lines import read_lines
from tests.support import override_conf

HEADER = "timestamp,user_id,txn_type,txn_amount,location,device"
RECORD = "2025-03-09 02:30:00::user1::debit::1.50::Leeds::A"


def write_files(base_dir, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content.encode())
    return str(base_dir)


@pytest.mark.parametrize("split_bytes", [997, 1 << 20])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split_bytes):
    lines = [
        f"line {line_no} " + "é" * (line_no % 40) if line_no % 9 else ""
        for line_no in range(1, 301)
    ]
    contents = {
        "a b+%20.log": "\n".join(lines) + "\n",
        "sub/crlf.log": "\r\n".join(lines),
    }
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = (
            read_lines(spark, write_files(tmp_path, contents))
            .drop("file_path")
            .collect()
        )
    assert sorted(actual) == [
        (name, *line)
        for name in ("a b+%20.log", "crlf.log")
        for line in enumerate(lines, 1)
    ]


def test_scan_logs_skips_metadata_and_junk_lines(spark, tmp_path):
    contents = {
        "a.log": f'raw_log\n{RECORD}\n\u2003"x, y" \nMALFORMED_LOG\n""\n\nlast',
        "header-only.log": "raw_log\n",
    }
    assert sorted(scan_logs(spark, write_files(tmp_path, contents)).collect()) == [
        ("a.log", 3, '"x, y"'),
        ("a.log", 7, "last"),
    ]


def test_duplicate_file_names_are_disambiguated(spark, tmp_path):
    write_files(
        tmp_path,
        {f"{day}/a.log": f"raw_log\n\n{RECORD}" for day in ("monday", "tuesday")},
    )
    assert read_landing_folder(spark, tmp_path / "monday").records_by_line().first()[
        :2
    ] == ("a.log", 3)
    assert (
        len(
            {
                row[:2]
                for row in read_landing_folder(spark, tmp_path)
                .records_by_line()
                .collect()
            }
        )
        == 2
    )


@pytest.mark.parametrize(
    "name", ["_b.log", ".b.log", "_day/c.log", "day/_c.log", "2025-03-09T07:00.log"]
)
def test_file_hidden_from_spark_raises_error_with_its_name(spark, tmp_path, name):
    write_files(
        tmp_path,
        dict.fromkeys(
            ["a.log", "_SUCCESS", "_temporary/0/_x", "day/.z.log.crc"], "raw_log"
        ),
    )
    assert [row.file_name for row in read_lines(spark, tmp_path).collect()] == ["a.log"]
    with pytest.raises(ValueError, match=name.removesuffix("/c.log")):
        read_lines(spark, write_files(tmp_path, {name: "raw_log"}))


def test_reads_multipart_file_with_special_characters_in_name(spark, tmp_path):
    parts = {
        "part-99999-a.txt": f"raw_log\n{RECORD}\n",
        "part-100000-a.txt": f"{RECORD}\nraw_log\n",
    }
    write_files(
        tmp_path,
        {
            f"file_name=_07%3A00 %25+.log/{part}": content
            for part, content in parts.items()
        },
    )
    result = read_landing_folder(
        spark, write_files(tmp_path, {"part-1.csv": f"{HEADER}\n,u2"})
    )
    assert sorted(result.records.select("file_name", "line_no").collect()) == [
        ("_07:00 %+.log", 3),
        ("part-1.csv", 2),
    ]
    assert sorted(result.rejected_lines.select("reject_reason", "line").collect()) == [
        ("empty_record", "raw_log"),
        ("header", HEADER),
        ("skipped", RECORD),
        ("skipped", "raw_log"),
    ]


def test_missing_path_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_landing_folder(spark, tmp_path / "nowhere")


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("timestamp,user_id\n", "bad.csv is neither.*txn_type"),
        (f"{HEADER},line_no\n", "reserved"),
        ("", "No file"),
    ],
)
def test_invalid_header_raises_descriptive_error(spark, tmp_path, content, message):
    with pytest.raises(ValueError, match=message):
        read_landing_folder(spark, write_files(tmp_path, {"bad.csv": content}))


def test_overwrite_archives_previous_output_even_on_failure(spark, tmp_path):
    path = f"{tmp_path}/ids"
    write_table(spark.range(3), path)
    assert write_table(spark.range(5), path).count() == 5
    with pytest.raises(Exception, match="stopped midway"):
        write_table(
            spark.range(7).filter("assert_true(id < 0, 'stopped midway') IS NULL"), path
        )
    assert [
        pq.read_table(archive).num_rows
        for archive in sorted((tmp_path / ARCHIVE_DIR).iterdir())
    ] == [3, 5]
    assert write_table(spark.range(9), path).count() == 9
