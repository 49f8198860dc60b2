"""Fleet and remote-query jobs against their reference SQL on the small and odd tables."""

import pytest

from scorekeep.plans import fleet
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantine_matches_sql(spark, request, which, scratch_dir):
    folder = request.getfixturevalue(which)
    assert_same(fleet.control_quarantine(spark, folder, scratch_dir), folder, fleet.CONTROL_QUARANTINE_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upsert_matches_sql(spark, request, which, scratch_dir):
    folder = request.getfixturevalue(which)
    state = f"{scratch_dir}/state"
    first = fleet.controls_upsert(spark, folder, state)
    assert_same(first, folder, fleet.CONTROLS_UPSERT_SQL)
    again = fleet.controls_upsert(spark, folder, state)
    assert_same(again, folder, fleet.CONTROLS_UPSERT_SQL)
