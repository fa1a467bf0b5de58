"""Test that jobs that iterate or sample their own partitions stay exact after executor data loss."""

import pytest

from fraudsieve.reports import REPORTS
from fraudsieve.specifications import load_specification
from tests.comparison import assert_matches_sql
from tests.faults import losing_executor_data


@pytest.mark.parametrize(
    "name", ["impossible_travel", "single_feature_auc", "device_sharing_rings"]
)
def test_report_matches_sql_after_shuffle_and_cache_loss(strained_spark, odd_dir, name):
    with losing_executor_data(strained_spark, seconds=1.5):
        assert_matches_sql(
            REPORTS[name](strained_spark, odd_dir), load_specification(name), odd_dir
        )
