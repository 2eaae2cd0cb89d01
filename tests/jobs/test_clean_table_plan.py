"""Check that readings that cannot be faulty bypass the anti join that removes faults."""

import pytest


@pytest.mark.job("energy_clean_training_table", "odd")
def test_valid_readings_bypass_anti_join(run):
    lines_above_join = run.plan[: run.plan.index("LeftAnti")].splitlines()
    assert [line for line in lines_above_join if line[:1].isalpha()][-1].startswith(
        "Union"
    )
