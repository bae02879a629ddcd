"""The command line lists jobs and writes a job's result."""

import os
import tempfile

from wattgrid.__main__ import available, main


def test_lists_and_runs_a_job(spark, sf_tiny, capsys):
    assert "market_hourly" in available() and "gas_series" in available()
    main(["--list"])
    assert "gas_series" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="wattgrid-cli-"), "gas")
    main(["gas_series", sf_tiny, out])
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(sf_tiny, "gas_prices.parquet")).count()
