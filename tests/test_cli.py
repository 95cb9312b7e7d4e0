"""The command-line runner."""

import uuid

from orderlens.__main__ import available, main
from orderlens.sources import shared_dir


def test_lists_every_job(capsys):
    names = available()
    assert {"payments_by_state", "orders_latest_state", "seller_scorecard"} <= set(names)
    main(["--list"])
    assert "payments_by_state" in capsys.readouterr().out.split()


def test_runs_a_job_to_parquet(spark, sf001):
    out = shared_dir(spark, "tests", uuid.uuid4().hex, "result")
    main(["customers_by_state", sf001, "--output", out])
    assert spark.read.parquet(out).count() > 0
