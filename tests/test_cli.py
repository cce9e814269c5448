"""The command line lists the reports and runs one into a folder."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import data_dir


def test_list_names_reports():
    out = subprocess.run([sys.executable, "-m", "hosiery", "list"], capture_output=True,
                         text=True, check=True, timeout=120).stdout.split()
    assert "result_table" in out and "profit_per_type" in out and "result_lookup" in out


def test_report_writes_parquet(spark, scratch_dir):
    from hosiery.__main__ import main
    target = os.path.join(scratch_dir, "types")
    main(["report", "profit_per_type", "--data", data_dir("sf0.001"), "--output", target])
    assert spark.read.parquet(target).count() == 3
