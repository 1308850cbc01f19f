"""Versions, shared dimensions, comparisons and request audits on hand-built rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabulon.operators import cells
from tests.helpers import obs_row, observations


def test_versions_and_a_past_state_rebuilt_from_them(spark):
    texts = ["5", "5", "7", None, None, "5", "x"]
    rows = [obs_row(i, 0, "T", "2024", "11", t, minutes=10 * i) for i, t in enumerate(texts)]
    # A second row at the same time counts only if it comes last in load order.
    rows += [obs_row(2, 5, "T", "2024", "11", "8", minutes=20), obs_row(4, 0, "T", "2024", "11", None, minutes=40)]
    obs = observations(spark, rows)
    got = cells.cell_versions(obs).orderBy("version").collect()
    assert [(v.version, v.DT, v.value) for v in got] == [(1, "5", 5.0), (2, "8", 8.0), (3, None, None), (4, "5", 5.0), (5, "x", None)]
    assert [v.valid_to for v in got] == [*(v.valid_from for v in got[1:]), None]
    for minute in range(0, 70, 5):
        moment = obs_row(0, 0, "T", "2024", "11", "", minutes=minute)[-1]
        want = cells.current_cell_values(obs.where(F.col("loaded_at") <= moment)).first().DT
        assert [v.DT for v in got if v.valid_from <= moment and (v.valid_to is None or v.valid_to > moment)] == [want]
