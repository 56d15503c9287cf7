"""The command-line runner writes a job's result as Parquet."""

import os

import pytest

from kharcha.__main__ import main
from tests.conftest import sf_dir


def test_runs_a_job_with_parameters(spark, workdir):
    out = os.path.join(workdir, "kpis")
    main(["month_kpis", sf_dir("0.001"), out, "--param", "as_of=2025-03-01"])
    df = spark.read.parquet(out)
    assert df.columns == ["user_id", "month_total", "month_txn_count", "daily_avg", "all_time_total"]
    assert df.count() > 0


def test_refuses_unknown_jobs_and_parameters(workdir):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf_dir("0.001"), os.path.join(workdir, "x")])
    with pytest.raises(SystemExit):
        main(["month_kpis", sf_dir("0.001"), os.path.join(workdir, "y"), "--param", "colour=red"])
