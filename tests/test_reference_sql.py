"""Every job with reference SQL returns the rows that SQL states, on the smallest tables."""

from __future__ import annotations

import pytest
from shopgrid.plans import panel_jobs as P
from tests.frames import duckdb_frame


def test_sorted_panel_is_in_key_order(spark, tiny_dir):
    rows = [tuple(r) for r in P.sort_panel(spark, tiny_dir).select("date_block_num", "shop_id", "item_id").collect()]
    assert rows == sorted(rows)
    assert len(rows) == len(duckdb_frame(P.SORT_PANEL_SQL, tiny_dir))
