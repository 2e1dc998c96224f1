"""Tests for running with default Spark config and without the package installed on executors."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
from importlib.util import find_spec

sys.path.insert(0, sys.argv[1])
from hooplake.queries import named_queries
from hooplake.session import build_session

spark = build_session("local[2]", {"spark.ui.enabled": "false"})
on_executors = spark.sparkContext.range(1).map(lambda _: bool(find_spec("hooplake"))).collect()
assert on_executors == [False]
for name in sys.argv[3:]:
    assert named_queries()[name](spark, sys.argv[2]).collect(), name
"""
PYTHON_WORKER_QUERIES = [
    "archive_member_inventory",
    "elo_ratings",
    "opponent_adjusted_ratings",
    "similar_players",
    "teammate_networks",
]


def test_python_tasks_run_without_package_on_executors(hostile_dir, tmp_path):
    repo_root = Path(__file__).resolve().parents[1]
    python_paths = [
        path for path in sys.path if path and Path(path).resolve() != repo_root
    ]
    env_overrides = {
        "PYTHONPATH": os.pathsep.join(python_paths),
        "SPARK_CONF_DIR": str(tmp_path),
    }
    environment = os.environ | env_overrides | {"PYSPARK_PYTHON": sys.executable}
    args = [repo_root, hostile_dir, *PYTHON_WORKER_QUERIES]
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT, *args],
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2_000:]
