"""Approximate listener counts stay within 5% (+1) of the exact counts, group by group."""

import os

import pytest

from encore.operators import kpis
from encore.plans import kpi_parts as kp
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_within_bound(spark, scale):
    source = os.path.join(data_root(), scale)
    est = kp.approx_unique_listeners_job(spark, source)
    exact = kp.unique_listeners_job(spark, source)
    rows = est.join(exact, est["created_date"].eqNullSafe(exact["created_date"])
                    & est["track_genre"].eqNullSafe(exact["track_genre"]), "full_outer").collect()
    assert rows
    for r in rows:
        assert r.approx_unique_listeners is not None and r.unique_listeners is not None
        assert abs(r.approx_unique_listeners - r.unique_listeners) <= 0.05 * r.unique_listeners + 1
        if r.unique_listeners == 0:
            assert r.approx_unique_listeners == 0


def test_large_groups_stay_far_within_bound(spark):
    """The standard error over groups of many listeners is a fifth of the bound at most."""
    size = 10_000
    plays = spark.range(0, 100 * size, numPartitions=4).selectExpr(
        f"date'2024-01-01' as {kpis.DAY}", f"cast(id % 100 as string) as {kpis.GENRE}", "id as listener")
    errors = [r.approx_unique_listeners / size - 1 for r in kpis.approx_unique_listeners(plays).collect()]
    assert len(errors) == 100 and (sum(e * e for e in errors) / 100) ** 0.5 <= 0.01
