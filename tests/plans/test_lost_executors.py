"""Test that results built on intermediate data survive the loss of cached blocks and shuffle output."""

import pytest

from provendor.catalog import COMMANDS_BY_NAME
from tests.support.compare import assert_same_rows
from tests.support.executors import simulate_executor_loss


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name",
    ["breach_streaks", "breach_concentration", "contract_timeline", "top_anomalies"],
)
def test_result_is_unchanged_after_executor_loss(spark, messy_dir, name):
    result = COMMANDS_BY_NAME[name](spark, messy_dir)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)
