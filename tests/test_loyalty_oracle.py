"""Loyalty jobs agree with their SQL statement on the odd and sf0.01 tables."""

import pytest

from tavola.plans import loyalty as L
from tests.compare import assert_same, data_dir

CASES = [
    (L.total_spend_job, L.TOTAL_SPEND_SQL),
    (L.visit_days_job, L.VISIT_DAYS_SQL),
    (L.visit_days_fixed_job, L.VISIT_DAYS_FIXED_SQL),
    (L.first_item_job, L.FIRST_ITEM_SQL),
    (L.first_item_fixed_job, L.FIRST_ITEM_FIXED_SQL),
    (L.top_item_job, L.TOP_ITEM_SQL),
    (L.favorite_item_job, L.FAVORITE_ITEM_SQL),
    (L.first_after_join_job, L.FIRST_AFTER_JOIN_SQL),
    (L.last_before_join_job, L.LAST_BEFORE_JOIN_SQL),
    (L.last_before_join_fixed_job, L.LAST_BEFORE_JOIN_FIXED_SQL),
    (L.spend_before_join_job, L.SPEND_BEFORE_JOIN_SQL),
    (L.points_job, L.POINTS_SQL),
    (L.join_week_points_job, L.JOIN_WEEK_POINTS_SQL),
    (L.join_week_points_fixed_job, L.JOIN_WEEK_POINTS_FIXED_SQL),
    (L.member_flag_job, L.MEMBER_FLAG_SQL),
    (L.member_rank_job, L.MEMBER_RANK_SQL),
    (L.loyalty_summary_job, L.LOYALTY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)
