"""Each job equals its reference SQL on the small tables and on the odd tables."""

from __future__ import annotations

import pytest

from reelkit.plans import features, ratings
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_feature_parity_has_no_differences(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert features.feature_parity_check(spark, root).count() == 0


ANALYTICS = ["frequent_genre_sets", "genre_rules_job", "trend_report_job", "cluster_profile",
             "cluster_examples", "head_tail_sample"]


@pytest.mark.parametrize("name", ANALYTICS)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_analytics_match_sql(spark, request, folder, name):
    from reelkit.plans import analytics
    root = request.getfixturevalue(folder)
    job = getattr(analytics, name)
    assert_same_rows(job(spark, root), getattr(analytics, name.upper() + "_SQL"), root)
