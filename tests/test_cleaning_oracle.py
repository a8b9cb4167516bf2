"""Cleaning jobs agree with their SQL statement on the odd and sf0.01 tables."""

import pytest

from tavola.plans import cleaning as C
from tests.compare import assert_same, data_dir

CASES = [
    (C.clean_orders_job, C.CUSTOMER_ORDERS_CLEAN_SQL),
    (C.clean_deliveries_job, C.DELIVERIES_CLEAN_SQL),
    (C.clean_deliveries_fixed_job, C.DELIVERIES_CLEAN_FIXED_SQL),
    (C.split_recipes_job, C.RECIPES_SPLIT_SQL),
    (C.modifier_pairs_job, C.MODIFIER_PAIRS_SQL),
    (C.type_audit_job, C.TYPE_AUDIT_SQL),
    (C.unreadable_values_job, C.UNREADABLE_VALUES_SQL),
    (C.order_detail_job, C.ORDER_DETAIL_SQL),
    (C.cleaning_run, C.DELIVERIES_CLEAN_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)
