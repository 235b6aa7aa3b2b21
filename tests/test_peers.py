"""Groups of like assets. The assets of the first test are made up."""

from __future__ import annotations

import numpy as np

from tests.conftest import sf_dir
from volatix.plans import peers

SCHEMA = "symbol string, percent_sd double, market_cap_usd double, volume_usd_24h double"


def test_clear_groups_are_found_and_numbered_by_volatility(spark):
    rng = np.random.default_rng(2)
    centres = [(-4, 20, 5), (-3, 5, 15), (-2, 20, 15), (-1, 5, 5), (0, 12, 10)]
    rows = [(f"S{g}{i}", *np.exp(np.array(c) + rng.normal(0, 0.1, 3)).tolist()) for g, c in enumerate(centres) for i in range(12)]
    found = peers.peer_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.symbol: r.risk_group for r in found} == {r[0]: int(r[0][1]) + 1 for r in rows}
    few = peers.peer_groups(spark.createDataFrame([("A", 1.0, 1.0, 1.0), ("B", 2.0, 1.0, 1.0), ("C", 2.0, 1.0, 1.0)], SCHEMA), starts=2).collect()
    assert {r.symbol: r.risk_group for r in few} == {"A": 1, "B": 2, "C": 2}
    assert peers.peer_groups(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_every_asset_is_nearest_to_its_own_group(spark):
    rows = peers.risk_peer_groups(spark, sf_dir("sf0.01")).collect()
    group = np.array([r.risk_group for r in rows])
    place = np.log([[r[m] for m in peers.MEASURES] for r in rows])
    place = (place - place.mean(axis=0)) / place.std(axis=0)
    means = np.array([place[group == g].mean(axis=0) for g in range(1, 6)])
    distance = np.linalg.norm(place[:, None] - means, axis=2)
    assert (distance[np.arange(len(rows)), group - 1] <= distance.min(axis=1) + 1e-6).all()
    assert (np.diff(means[:, 0]) > 0).all() and len({r.symbol for r in rows}) == len(rows)
