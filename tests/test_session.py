"""Saved state outlives an application, and changed input is noticed."""

import os
import subprocess
import sys
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from quarry.session import input_signature

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

APPLICATION = """
import sys
from pyspark.sql import SparkSession
from quarry.session import load_json, save_json, state_path
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
path = state_path(spark, "models", "test", "x")
before = load_json(spark, path)
save_json(spark, path, {"runs": (before or {"runs": 0})["runs"] + 1})
print("RUNS", load_json(spark, path)["runs"])
"""


def test_second_application_finds_saved_state():
    shared = tempfile.mkdtemp(prefix="quarry-shared-")
    env = os.environ | {"PYTHONPATH": ROOT}
    for n in (1, 2):
        run = subprocess.run([sys.executable, "-c", APPLICATION, shared], env=env, capture_output=True, text=True, timeout=300)
        assert f"RUNS {n}" in run.stdout, run.stderr[-2000:]


def test_signature_covers_every_file(spark):
    folder = tempfile.mkdtemp(prefix="quarry-sig-")
    os.makedirs(f"{folder}/t/sub")
    pq.write_table(pa.table({"a": [1]}), f"{folder}/t/sub/x.parquet")
    first = input_signature(f"{folder}/t")
    assert first == input_signature(f"{folder}/t")
    pq.write_table(pa.table({"a": [1, 2, 3]}), f"{folder}/t/sub/x.parquet")
    rewritten = input_signature(f"file://{folder}/t"), input_signature(f"{folder}/t")
    assert rewritten[1] != first
    pq.write_table(pa.table({"a": [1]}), f"{folder}/t/sub/y.parquet")
    assert input_signature(f"{folder}/t") not in (first, rewritten[1])
