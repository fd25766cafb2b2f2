"""Jobs against independently written DuckDB SQL over the same stored tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows
from diamondlake.plans import analysis, games, loads


def test_flagship_has_rows_at_larger_scale(spark):
    import os
    from support import data_root

    root = os.path.join(data_root(), "sf0.1")
    assert_same_rows(analysis.team_slot_stats(spark, root), analysis.TEAM_SLOT_STATS_SQL, root)
    assert analysis.team_slot_stats(spark, root).count() > 0
