"""The command line: a daily run, validation on its own, and a report with nested columns as CSV."""

from __future__ import annotations

import pytest

from faregate.__main__ import main
from faregate.plans.warehouse import Warehouse, read_quarantine
from tests.conftest import tables_dir


def test_daily_run_then_validation_alone(spark, tmp_path):
    wh = str(tmp_path / "wh")
    main(["daily", "--tables", tables_dir("sf0.001"), "--warehouse", wh, "--date", "2025-01-01"])
    before = read_quarantine(spark, Warehouse(wh).quarantine).where("source_table = 'raw.yellow_trips'").count()
    main(["validate", "--warehouse", wh, "--since", "2025-01-01", "--task", "validate_trips"])
    assert read_quarantine(spark, Warehouse(wh).quarantine).where("source_table = 'raw.yellow_trips'").count() == 2 * before
    with pytest.raises(SystemExit):
        main(["validate", "--warehouse", wh, "--since", "2025-01-01", "--task", "validate_everything"])
