"""Customer value segments: exact measures, quartile scores from the sketch."""

import pytest

from tavola.plans import loyalty
from tests.compare import assert_same, data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_measures_and_scores(spark, folder):
    root = data_dir(folder)
    out = loyalty.value_segments_job(spark, root)
    assert_same(out.select("customer_id", "recency_days", "frequency", "monetary"),
                loyalty.CUSTOMER_MEASURES_SQL, root)
    rows = out.collect()
    for measure, score, better_high in (("frequency", "f_score", True), ("monetary", "m_score", True),
                                        ("recency_days", "r_score", False)):
        pairs = sorted((r[measure], r[score]) for r in rows if r[measure] is not None)
        scores = [s for _, s in pairs]
        assert set(scores) <= {1, 2, 3, 4}
        # Scores never go backwards as the measure grows (or shrinks, for recency).
        assert scores == (sorted(scores) if better_high else sorted(scores, reverse=True))
        # Sketch boundaries are values of the data whose rank is within the
        # sketch error of the quartile: q1 is the largest value scored worst
        # for frequency and spend; q3 is the largest recency not scored worst.
        values = [v for v, _ in pairs]
        n = len(values)
        level = 0.25 if better_high else 0.75
        inside = [v for v, sc in pairs if (sc == 1 if better_high else sc != 1)]
        if inside:
            q = max(inside)
            below = sum(1 for v in values if v < q) / n
            at_or_below = sum(1 for v in values if v <= q) / n
            assert below <= level + 0.01 and at_or_below >= level - 0.01, (measure, below, at_or_below)
    assert all(r.rfm == f"{r.r_score}{r.f_score}{r.m_score}" for r in rows if r.r_score)
