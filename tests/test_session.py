"""The jobs run in a session without any settings of its own."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

PLAIN_SESSION = """
import sys
from pyspark.sql import SparkSession
from parkwatch import jobs

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("rows", jobs.ingest_captures(spark, sys.argv[1]).count())
print("cuts", jobs.alert_threshold_model(spark, sys.argv[1]).count())
"""

README_SESSION = """
import sys
from parkwatch.session import local_session
from parkwatch import jobs

spark = local_session(cores=2)
print("rows", jobs.ingest_captures(spark, sys.argv[1]).count())
print("cuts", jobs.streaming_latest_forecast(spark, sys.argv[1]).count() > 0)
"""


def run(code, scratch, tables):
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_CONF", "PYSPARK_SUBMIT"))}
    env["SPARK_CONF_DIR"] = scratch  # no settings from the machine
    done = subprocess.run([sys.executable, "-c", code, tables], cwd=scratch, env=env | {"PYTHONPATH": ROOT},
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    return dict(line.split() for line in done.stdout.splitlines() if line.startswith(("rows", "cuts")))


def test_jobs_that_write_and_checkpoint_run_in_a_plain_session(tables_root, scratch):
    got = run(PLAIN_SESSION, scratch, os.path.join(tables_root, "sf0.001"))
    assert int(got["rows"]) > 0 and int(got["cuts"]) > 0


def test_jobs_run_in_the_local_session_of_the_library(tables_root, scratch):
    got = run(README_SESSION, scratch, os.path.join(tables_root, "sf0.001"))
    assert int(got["rows"]) > 0 and got["cuts"] == "True"
