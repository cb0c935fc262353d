"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import os

from churnlens.cli import main


def test_run_writes_output(spark, data_root, tmp_path):
    out = str(tmp_path / "flags")
    assert main(["run", "behavior_flags", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3
