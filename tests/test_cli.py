"""The command-line entry point."""

import os
import tempfile

import pytest

from dropgrid import jobs
from dropgrid.__main__ import job_names, main


def test_lists_jobs():
    names = job_names()
    assert "warehouse_kpis" in names and "kpi_history" in names and "stream_csv_drops" in names


def test_writes_a_job_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="dropgrid-cli-"), "kpis")
    assert main(["warehouse_kpis", sf0001, "--as-of", "2025-01-01 09:00:00", "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.warehouse_kpis(spark, sf0001).count()
    with pytest.raises(Exception):
        main(["warehouse_kpis", sf0001, "--output", out])


def test_rejects_as_of_for_jobs_without_it(sf0001):
    with pytest.raises(SystemExit):
        main(["fleet_capacity", sf0001, "--as-of", "2025-01-01 09:00:00"])
