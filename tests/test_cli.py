import os
import tempfile

import pytest

from quarry.__main__ import main, resolve
from quarry.plans import sales


def test_resolve_and_write(spark, sf001):
    assert resolve("sales.monthly_totals") is sales.monthly_totals
    out = os.path.join(tempfile.mkdtemp(prefix="quarry-cli-"), "monthly")
    assert main(["sales.monthly_totals", sf001, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == sales.monthly_totals(spark, sf001).count()


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        resolve("sales.no_such_job")
    with pytest.raises(SystemExit):
        resolve("monthly_totals")
