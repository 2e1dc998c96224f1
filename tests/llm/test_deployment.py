"""Test the corpus operators with task failures and without the package installed on executors."""

import os
import subprocess
import sys
from pathlib import Path

# In the second run of each query, every mapInArrow task fails once after producing its output.
SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])
from pyspark import TaskContext

from hooplake.llm import queries
from hooplake.session import build_session

settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
spark = build_session("local[2,2]", settings)
spark.sparkContext.setLogLevel("OFF")
frame = type(spark.range(0))
map_in_arrow = frame.mapInArrow


def failing_once(rows, work, schema):
    def work_and_die(batches):
        yield from work(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up outage")

    return map_in_arrow(rows, work_and_die, schema)


for name in sys.argv[3:]:
    results = []
    for frame.mapInArrow in (map_in_arrow, failing_once):
        results.append(sorted(map(repr, getattr(queries, name)(spark, sys.argv[2]).collect())))
    assert results[0] == results[1] != [], name
"""
PYTHON_WORKER_QUERIES = [
    "nearest_embeddings",
    "document_languages",
    "training_order",
    "packed_documents",
    "near_duplicate_documents",
    "document_token_counts",
    "document_licenses",
]


def test_python_tasks_are_self_contained_and_safe_to_retry(tmp_path):
    repo_root = Path(__file__).resolve().parents[2]
    import_paths = [
        path for path in sys.path if path and Path(path).resolve() != repo_root
    ]
    env_overrides = {
        "PYTHONPATH": os.pathsep.join(import_paths),
        "SPARK_CONF_DIR": str(tmp_path),
    }
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT, repo_root, data_dir, *PYTHON_WORKER_QUERIES],
        cwd=tmp_path,
        env=os.environ | env_overrides | {"PYSPARK_PYTHON": sys.executable},
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr[-2_000:]
