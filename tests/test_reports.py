"""Silver, gold, history and refresh reports against their reference SQL."""

from __future__ import annotations

import pytest

from panelflow.plans import gold, history, refresh
from tests.conftest import duck, scale_folder
from tests.frames import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_indicator_coverage(spark, scale):
    folder = scale_folder(scale)
    assert_same(gold.indicator_coverage_plan(spark, folder), duck(folder), gold.INDICATOR_COVERAGE_SQL)
