"""Tests for atomic updates to a directory of tables under failures, crashes and concurrent runs."""

import shutil
from itertools import count

import pytest

from acoledger.sources.folders import Folder, OwnFolder
from acoledger.sources.tables import replace_table

TABLES = ("first", "second")
FILE_SYSTEM_OPERATIONS = [
    (Folder, "make"),
    (Folder, "mark"),
    (Folder, "move_to"),
    (OwnFolder, "remove"),
]


class SimulatedCrash(BaseException):
    pass


def write(run, text):
    for name in TABLES:
        Folder(run.root.spark, run.path(name)).mark("rows", text)
    return {name: run.table(name) for name in TABLES}


def publish(folder, text):
    with folder.run(text) as run:
        return run.commit(write(run, text), {"text": text})


def read_version_contents(version):
    contents = (
        Folder(version.root.spark, version.path(name)).read_mark("rows")
        for name in TABLES
    )
    return {*contents, version.settings["text"]}


def inject_file_system_failure(patch, failure_step, is_permanent):
    """Fail just before or after one file system operation, and all later ones if ``is_permanent``."""
    step_counter = count()

    def maybe_fail():
        if (
            (step := next(step_counter)) == failure_step
            or is_permanent
            and step > failure_step
        ):
            raise SimulatedCrash if is_permanent else RuntimeError("lost connection")

    for cls, method_name in FILE_SYSTEM_OPERATIONS:

        def flaky_operation(*args, operation=getattr(cls, method_name)):
            maybe_fail()
            operation(*args)
            maybe_fail()

        patch.setattr(cls, method_name, flaky_operation)


def test_replace_table_rolls_back_when_move_fails(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    original_move = Folder.move_to
    replace_table(spark.range(2), path)

    def fail_incoming_move(source, target):
        if "_incoming" in source.path:
            raise OSError("quota exceeded")
        original_move(source, target)

    monkeypatch.setattr(Folder, "move_to", fail_incoming_move)
    with pytest.raises(OSError, match="quota exceeded"):
        replace_table(spark.range(9), path)
    assert spark.read.parquet(path).count() == 2
