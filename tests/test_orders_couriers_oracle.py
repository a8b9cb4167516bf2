"""Order and courier jobs agree with their SQL statement."""

import pytest

from tavola.plans import couriers as R
from tavola.plans import orders as O
from tests.compare import assert_same, data_dir

CASES = [
    (O.item_count_job, O.ITEM_COUNT_SQL),
    (O.unique_customers_job, O.UNIQUE_SQL),
    (O.unique_orders_job, O.UNIQUE_FIXED_SQL),
    (O.successful_job, O.SUCCESSFUL_SQL),
    (O.successful_by_runner_job, O.SUCCESSFUL_FIXED_SQL),
    (O.delivered_by_type_job, O.DELIVERED_BY_TYPE_SQL),
    (O.delivered_by_type_fixed_job, O.DELIVERED_BY_TYPE_FIXED_SQL),
    (O.by_customer_type_job, O.BY_CUSTOMER_TYPE_SQL),
    (O.max_items_job, O.MAX_ITEMS_SQL),
    (O.max_items_fixed_job, O.MAX_ITEMS_FIXED_SQL),
    (O.change_counts_job, O.CHANGE_COUNTS_SQL),
    (O.change_counts_fixed_job, O.CHANGE_COUNTS_FIXED_SQL),
    (O.both_changes_job, O.BOTH_CHANGES_SQL),
    (O.both_changes_fixed_job, O.BOTH_CHANGES_FIXED_SQL),
    (O.by_hour_job, O.BY_HOUR_SQL),
    (O.by_weekday_job, O.BY_WEEKDAY_SQL),
    (R.weekly_signups_job, R.WEEKLY_SIGNUPS_SQL),
    (R.weekly_signups_fixed_job, R.WEEKLY_SIGNUPS_FIXED_SQL),
    (R.pickup_minutes_job, R.PICKUP_MINUTES_SQL),
    (R.pickup_minutes_fixed_job, R.PICKUP_MINUTES_FIXED_SQL),
    (R.prep_by_size_job, R.PREP_BY_SIZE_SQL),
    (R.prep_by_size_fixed_job, R.PREP_BY_SIZE_FIXED_SQL),
    (R.customer_distance_job, R.CUSTOMER_DISTANCE_SQL),
    (R.customer_distance_fixed_job, R.CUSTOMER_DISTANCE_FIXED_SQL),
    (R.duration_range_job, R.DURATION_RANGE_SQL),
    (R.speed_job, R.SPEED_SQL),
    (R.speed_fixed_job, R.SPEED_FIXED_SQL),
    (R.success_rate_job, R.SUCCESS_RATE_SQL),
    (R.success_rate_fixed_job, R.SUCCESS_RATE_FIXED_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)
