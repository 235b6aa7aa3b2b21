"""Daily log-return volatility against a hand computation on built rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from volatix.plans.history import history_return_volatility

UTC = dt.timezone.utc


def _ts(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def _write_history(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="volatix-returns-")
    schema = "symbol string, obs_ts timestamp, value double, ingested_at timestamp, seq bigint"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "coin_history.parquet"))
    return folder


def test_returns_skip_zero_closes_and_use_restated_prices(spark):
    late = _ts(9, 0)
    rows = [
        # AAA: two ticks on day 1 (close 100), a restated day-2 price (105 then 110),
        # a zero close on day 3 that is left out, and 121 on day 4.
        ("AAA", _ts(1, 1), 90.0, _ts(1, 2), 1),
        ("AAA", _ts(1, 20), 100.0, _ts(1, 21), 2),
        ("AAA", _ts(2, 12), 105.0, _ts(2, 13), 3),
        ("AAA", _ts(2, 12), 110.0, late, 4),
        ("AAA", _ts(3, 12), 0.0, _ts(3, 13), 5),
        ("AAA", _ts(4, 12), 121.0, _ts(4, 13), 6),
        # BBB: a single quoted day, so no return.
        ("BBB", _ts(1, 12), 5.0, _ts(1, 13), 7),
        # CCC: a missing price does not make a day.
        ("CCC", _ts(1, 12), None, _ts(1, 13), 8),
        ("CCC", _ts(2, 12), 2.0, _ts(2, 13), 9),
        ("CCC", _ts(3, 12), 1.0, _ts(3, 13), 10),
    ]
    got = {r["symbol"]: r for r in history_return_volatility(spark, _write_history(spark, rows)).collect()}
    assert set(got) == {"AAA", "BBB", "CCC"}

    a = [math.log(110 / 100), math.log(121 / 110)]
    mean = sum(a) / 2
    sd = math.sqrt(sum((x - mean) ** 2 for x in a) / (len(a) - 1))
    assert got["AAA"]["n_days"] == 3 and got["AAA"]["n_returns"] == 2
    assert math.isclose(got["AAA"]["mean_log_return"], mean, rel_tol=1e-12)
    assert math.isclose(got["AAA"]["daily_volatility"], sd, rel_tol=1e-12)
    assert math.isclose(got["AAA"]["annualised_volatility"], sd * math.sqrt(365), rel_tol=1e-12)
    assert got["AAA"]["first_date"] == dt.date(2024, 1, 1) and got["AAA"]["last_date"] == dt.date(2024, 1, 4)

    assert got["BBB"]["n_days"] == 1 and got["BBB"]["n_returns"] == 0
    assert got["BBB"]["daily_volatility"] is None and got["BBB"]["mean_log_return"] is None

    assert got["CCC"]["n_days"] == 2 and got["CCC"]["n_returns"] == 1
    assert math.isclose(got["CCC"]["mean_log_return"], math.log(0.5), rel_tol=1e-12)
    assert got["CCC"]["daily_volatility"] is None
