"""The tail-only daily cross-section equals the one from the full feature table."""

from __future__ import annotations

import os

import pytest

from lendwise.operators import daily, features
from lendwise.plans.common import clean_bars, feature_table


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_tail_cross_section_equals_full(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    full = sorted(features.latest_cross_section(feature_table(spark, root)).collect())
    tail = sorted(daily.latest_feature_rows(clean_bars(spark, root)).collect())
    assert full and full == tail
