"""Shuffled inputs of the risk models. The values in the first test are made up."""

from __future__ import annotations

from tests.conftest import sf_dir
from volatix.plans import drivers, risk


def test_a_shuffle_uses_every_value_once(spark):
    rows = [(f"S{i:03}", i % 5, float(i), float(-i)) for i in range(60)]
    schema = "symbol string, label int, a double, b double"
    made = drivers.shuffled(spark.createDataFrame(rows, schema), ["a", "b"], 3, seed=1).collect()
    turns = {t: sorted((r.symbol, r.label, r.a, r.b) for r in made if r.turn == t) for t in range(7)}
    assert len(made) == 7 * 60 and turns[0] == rows
    for turn in range(1, 7):
        mine, other = (2, 3) if turn % 2 else (3, 2)
        assert [(r[0], r[1], r[other]) for r in turns[turn]] == [(r[0], r[1], r[other]) for r in rows]
        assert sorted(r[mine] for r in turns[turn]) == sorted(r[mine] for r in rows)
        assert sum(x[mine] == y[mine] for x, y in zip(turns[turn], rows, strict=True)) < 10
    assert len({str(t) for t in turns.values()}) == 7
    again = drivers.shuffled(spark.createDataFrame(rows[::-1], schema).repartition(5), ["a", "b"], 3, seed=1).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, made), key=str)


def test_copies_are_not_broadcast(spark):
    made = drivers.shuffled(spark.createDataFrame([("A", 1.0), ("B", 2.0)], "symbol string, a double"), ["a"], 10, seed=1)
    assert "BroadcastHashJoin" not in made._jdf.queryExecution().executedPlan().toString()
    assert made.count() == 22


def test_drivers_of_the_risk_models(spark, out_dir):
    settings = risk.Settings(n_trees=10)
    rows = drivers.risk_drivers(spark, sf_dir("sf0.01"), out_dir, settings).collect()
    assert sorted((r.model, r.feature) for r in rows) == sorted((m.name, f) for m in risk.RISK_MODELS for f in m.features)
    fitted, stats = risk.load_models(spark, out_dir)
    held_out = risk.standardize(spark.read.parquet(f"{out_dir}/raw_features"), stats).where("held_out")
    scored = risk.predict(held_out, fitted).collect()
    for model in risk.RISK_MODELS:
        own = sorted((r for r in rows if r.model == model.name), key=lambda r: r.driver_rank)
        right = sum(r[model.score_col] == r.avg_volatility for r in scored)
        assert {(r.n_test, r.accuracy) for r in own} == {(len(scored), right / len(scored))}
        assert [r.driver_rank for r in own] == list(range(1, len(own) + 1))
        assert [r.accuracy_drop for r in own] == sorted((r.accuracy_drop for r in own), reverse=True)
