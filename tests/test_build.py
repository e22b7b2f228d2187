"""Tests for the full refresh and the CLI."""

import os
import shutil

import pytest

from acoledger import cli
from acoledger.plans.table_set import TableSet, table
from acoledger.sources.tables import replace_table
from tests.support.comparison import assert_same_rows


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_run_writes_single_job_and_rejects_existing_output(
    spark, raw_dir, sql, tmp_path
):
    command = [
        "run",
        "assignment_packages",
        "--input",
        raw_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    assert [cli.main(command), cli.main(command)] == [0, 1]
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(output_df.toArrow(), sql["assignment_packages"])


def test_missing_input_fails_before_writing(spark, tmp_path):
    assert (
        cli.main(["build", "dev", "--input", str(tmp_path), "--output", str(tmp_path)])
        == 1
    )
    assert cli.main(["load", "--delivery", str(tmp_path), "--raw", str(tmp_path)]) == 1
    assert get_file_mtimes(tmp_path) == {}


@pytest.mark.parametrize(
    "arguments",
    [
        ["staging"],
        ["dev", "--cap", "3"],
        ["dev", "--cap", "nan"],
        ["dev", "--input", " "],
        ["dev", "--select", "gold_layer"],
    ],
)
def test_rejects_invalid_cli_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["build", "--input", "raw", "--output", "out", *arguments])
    assert exc_info.value.code == 2


def test_failure_skips_downstream_writes_and_rerun_completes_them(spark, tmp_path):
    class DependentTables(TableSet):
        first_value = "raise_error('executor lost')"

        @table
        def first(self):
            return self.spark.range(3).selectExpr(
                f"CAST({self.first_value} AS INT) AS value"
            )

        @table
        def second(self):
            return self.first.groupBy().sum()

    paths = {name: str(tmp_path / name) for name in ("second", "first")}
    with pytest.raises(Exception, match="executor lost"):
        DependentTables(spark).write(paths)
    assert not (tmp_path / "second").exists()
    DependentTables.first_value = "id"
    assert DependentTables(spark).write(paths)["second"].collect() == [(3,)]


def test_replace_table_preserves_table_on_failure_and_backs_it_up_on_success(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    replace_table(spark.range(2), path)
    with pytest.raises(Exception, match="disk full"):
        replace_table(
            spark.range(9).filter("id < 8 OR raise_error('disk full') IS NULL"), path
        )
    assert (spark.read.parquet(path).count(), os.listdir(tmp_path)) == (2, ["table"])
    assert replace_table(spark.range(5), path).count() == 5
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 2
