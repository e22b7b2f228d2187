"""Test Spark session startup in a subprocess."""

import os
import subprocess
import sys
from pathlib import Path

SESSION_SCRIPT = """
from acoledger.session import start_session
start_session()
conf = start_session().conf
print(conf.get("spark.sql.files.maxPartitionBytes"), conf.get("spark.sql.files.openCostInBytes"))
"""


def test_spark_submit_conf_overrides_recommended_setting():
    submit_args = (
        "--master local[1] --conf spark.sql.files.maxPartitionBytes=512m pyspark-shell"
    )
    output = subprocess.check_output(
        [sys.executable, "-c", SESSION_SCRIPT],
        cwd=Path(__file__).parents[1],
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": submit_args},
        text=True,
        timeout=300,
    )
    assert output.split()[-2:] == ["512m", "1m"]
