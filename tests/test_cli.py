"""Tests for the command-line interface."""

import pytest

from airtally import cli
from tests.support import assert_matches_sql, reading, collect_sorted_rows, settings


def test_list_prints_every_entry_point_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.get_entry_points())
    assert all(line.endswith(".") for line in lines)


def test_init_creates_inputs_for_feed_requests(spark, tmp_path):
    data_args = ["--data", str(tmp_path)]
    output_path = str(tmp_path / "requests")
    cli.main(
        ["init", *data_args, "--weather-endpoint", "w", "--air-quality-endpoint", "a"]
    )
    cli.main(["run", "feed_requests", *data_args, "--save", output_path])
    requests = collect_sorted_rows(spark.read.parquet(output_path))
    variables = "pm2_5,pm10,nitrogen_dioxide,ozone"
    url = f"a?latitude=28.6139&longitude=77.209&hourly={variables}&past_days=30"
    assert len(requests) == 20 and ("Delhi", "air_quality", url) in requests


def test_job_writes_to_specified_directory_and_database(spark, small_dir, tmp_path):
    output_args = ["--output", str(tmp_path), "--database", "from_cli"]
    cli.main(["run", "stage_csv_uploads", "--data", small_dir, *output_args])
    files = spark.table("from_cli.staging_air_weather").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_local_files_are_staged_in_upload_order(spark, tmp_path):
    data_args = ["--data", str(tmp_path / "data")]
    for name, content in (
        ("z.csv", b"city,timestamp\nfirst,t"),
        ("a.csv", b"timestamp,city\nt,\xff"),
    ):
        (tmp_path / name).write_bytes(content)
        cli.main(["upload", str(tmp_path / name), *data_args])
    cli.main(
        ["run", "stage_csv_uploads", *data_args, "--output", str(tmp_path / "out")]
    )
    staged_rows = collect_sorted_rows(
        spark.table("air_quality.staging_air_weather"), "upload_id", "city"
    )
    assert [city for _, city in staged_rows] == ["first", "\ufffd"]


def test_clean_handles_csv_split_across_partitions(spark, small_dir, tmp_path):
    hours = [hour for hour in range(600) if hour != 7]
    rows = [reading(hour, ozone=ozone) for ozone in (1, 2) for hour in hours]
    lines = [
        ",".join(rows[0]).upper(),
        *(",".join(map(str, row.values())) for row in rows),
    ]
    (tmp_path / "raw.csv").write_text("\r\n".join(lines))
    io_args = [
        "--data",
        small_dir,
        "--output",
        str(tmp_path / "out"),
        "--database",
        "by_path",
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        cli.main(["clean", str(tmp_path / "raw.csv"), *io_args])
    assert (
        collect_sorted_rows(spark.table("by_path.clean_air_weather"), "ozone")
        == [(2,)] * 600
    )
    counts_df = spark.table("by_path.cleaning_counts_by_city")
    assert collect_sorted_rows(
        counts_df, "city", "n_loaded", "n_key_duplicates", "n_inserted"
    ) == [("Arden", 1198, 599, 1)]


def test_sql_resolves_qualified_and_unqualified_table_names(spark, small_dir, tmp_path):
    statement = "TABLE clean_air_weather UNION TABLE adhoc.published_readings"
    output_path = str(tmp_path / "answer")
    try:
        cli.main(
            [
                "sql",
                statement,
                "--data",
                small_dir,
                "--database",
                "adhoc",
                "--save",
                output_path,
            ]
        )
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert_matches_sql(
        spark.read.parquet(output_path), "FROM published_readings", small_dir
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["clean_readings"], "needs --output"),
        (["coverage", "--output", "x"], "writes nothing"),
        (["coverage", "--pollutant", "ozone"], "takes no --pollutant"),
    ],
)
def test_run_exits_on_missing_or_unsupported_options(arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(["run", *arguments, "--data", "unused"])
