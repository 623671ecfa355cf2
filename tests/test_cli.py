"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    return subprocess.run([sys.executable, "-m", "tactful", *args], cwd=REPO, capture_output=True, text=True,
                          timeout=600)


def test_runs_a_job(tmp_path):
    out = str(tmp_path / "counts")
    result = run("class_counts", data_dir("sf0.001"), "--out", out, "--cores", "2")
    assert result.returncode == 0, result.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
