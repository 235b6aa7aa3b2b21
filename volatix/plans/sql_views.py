"""Reference SQL (DuckDB dialect) shared by the jobs' reference statements.

Each job module defines ``<JOB>_SQL`` constants that state what the job
returns, over tables named ``coin_snapshot``, ``coin_history`` and
``coin_metrics``. They are independent re-statements used by the tests, not
the way the jobs run. This module holds the common building blocks: the
cleaned inputs, the labels, the category codes and the history profile.
"""

from __future__ import annotations

from volatix.functions.numeric import MISSING_TOKENS
from volatix.sources.schemas import CATEGORY_COLUMNS, SNAPSHOT_DOUBLE_COLUMNS

INF = "CAST('inf' AS DOUBLE)"


def sdiv(a: str, b: str) -> str:
    """Guarded division: nonzero/0 is signed infinity, 0/0 or null is null."""
    return (
        f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL "
        f"WHEN ({b}) = 0 AND ({a}) = 0 THEN NULL "
        f"WHEN ({b}) = 0 AND ({a}) > 0 THEN {INF} "
        f"WHEN ({b}) = 0 THEN -{INF} "
        f"ELSE ({a}) / ({b}) END)"
    )


def nonan(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def ratio(move: str, price: str) -> str:
    return (
        f"(CASE WHEN {move} IS NULL OR {price} IS NULL THEN 0.0 "
        f"WHEN {price} = 0 AND {move} = 0 THEN 0.0 "
        f"WHEN {price} = 0 THEN {INF} ELSE abs({move} / {price}) END)"
    )


def band(r: str, e1: float, e2: float, e3: float) -> str:
    return (
        f"(CASE WHEN {r} = 0 THEN 1 WHEN {r} > 0 AND {r} < {e1} THEN 2 "
        f"WHEN {r} >= {e1} AND {r} < {e2} THEN 3 WHEN {r} >= {e2} AND {r} < {e3} THEN 4 ELSE 5 END)"
    )


def finite(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND abs({c}) <> {INF})"


SNAP_CTE = (
    "snap AS (SELECT NULLIF(symbol, '') AS symbol, "
    + ", ".join(f"{nonan(c)} AS {c}" for c in SNAPSHOT_DOUBLE_COLUMNS)
    + ", "
    + ", ".join(f"NULLIF({c}, '') AS {c}" for c in CATEGORY_COLUMNS)
    + ", captured_at FROM coin_snapshot), "
    "snap_k AS (SELECT * FROM snap WHERE symbol IS NOT NULL)"
)

LABELS_CTE = (
    "lab0 AS (SELECT *, "
    f"{ratio('PriceMovement_Price_30day', 'price_usd')} AS price_change_30, "
    f"{ratio('PriceMovement_Price_90day', 'price_usd')} AS price_change_90 FROM snap_k), "
    "lab1 AS (SELECT *, CASE WHEN price_change_30 > 61.5 THEN 1 ELSE 0 END AS percent_30_day_change_bin, "
    f"{band('price_change_90', 25, 100, 500)} AS vola_score_90, "
    f"{band('price_change_30', 10, 50, 100)} AS vola_score_30 FROM lab0), "
    "labels AS (SELECT *, CAST(round_even((vola_score_90 + vola_score_30) / 2.0, 0) AS INTEGER) AS avg_volatility FROM lab1)"
)

DICT_CTE = (
    "dict AS (SELECT column_name, value, "
    "CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM ("
    "SELECT DISTINCT column_name, value FROM (UNPIVOT (SELECT "
    + ", ".join(CATEGORY_COLUMNS)
    + " FROM snap_k) ON "
    + ", ".join(CATEGORY_COLUMNS)
    + " INTO NAME column_name VALUE value) WHERE value IS NOT NULL))"
)


def coded(c: str, alias: str = "s") -> str:
    return f"COALESCE((SELECT d.code FROM dict d WHERE d.column_name = '{c}' AND d.value = {alias}.{c}), -1)"


HIST_CTE = (
    f"hist AS (SELECT symbol, obs_ts, {nonan('value')} AS value, ingested_at, seq FROM coin_history), "
    "hist_k AS (SELECT * FROM hist WHERE symbol IS NOT NULL AND obs_ts IS NOT NULL)"
)

ROLLED_CTE = (
    "rolled AS (SELECT symbol, obs_ts, seq, value, CAST(count(*) OVER w AS INTEGER) AS window_rows, "
    "CASE WHEN count(value) OVER w = 10 THEN stddev_pop(value) OVER w END AS rolling_std FROM hist_k "
    "WINDOW w AS (PARTITION BY symbol ORDER BY obs_ts, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))"
)

PROFILE_CTE = (
    "prof0 AS (SELECT symbol, avg(rolling_std) AS std_dev, max(value) AS max_value, min(value) AS min_value, "
    "avg(value) AS avg_value FROM rolled GROUP BY symbol), "
    f"profile AS (SELECT symbol, std_dev, max_value, min_value, avg_value, {sdiv('std_dev', 'avg_value')} AS percent_sd, "
    f"{sdiv('max_value - min_value', 'avg_value')} AS value_volatility_score FROM prof0)"
)

DEDUPE_CTE = (
    "dedupe AS (SELECT symbol, obs_ts, arg_max_null(value, (ingested_at, seq)) AS value, max(ingested_at) AS ingested_at, "
    "arg_max_null(seq, (ingested_at, seq)) AS seq, count(DISTINCT seq) AS n_versions FROM hist_k GROUP BY symbol, obs_ts)"
)


def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


MISSING = f"({sql_list([t for t in MISSING_TOKENS])})"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trimmed(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def sheet_number(c: str) -> str:
    return (
        f"(CASE WHEN {c} IS NULL OR {c} IN {MISSING} THEN 0.0 "
        f"WHEN regexp_matches({trimmed(c)}, '{DECIMAL_RE}') THEN TRY_CAST({trimmed(c)} AS DOUBLE) END)"
    )


def unparseable(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN {MISSING} AND NOT regexp_matches({trimmed(c)}, '{DECIMAL_RE}'))"


# The second header row of the sheet is recognised by its header texts.
METRICS_CTE = (
    "sheet AS (SELECT * FROM coin_metrics WHERE NOT (_c0 = 'ID' AND _c3 = 'Symbol')), "
    f"metrics_t AS (SELECT CASE WHEN _c0 IN {MISSING} THEN NULL ELSE _c0 END AS id, "
    f"CASE WHEN _c2 IS NULL OR _c2 IN {MISSING} THEN NULL ELSE _c2 END AS name, NULLIF(_c3, '') AS symbol, "
    f"{sheet_number('_c17')} AS sharpe_ratio, {sheet_number('_c21')} AS mdd, "
    f"({unparseable('_c17')} OR {unparseable('_c21')}) AS bad FROM sheet), "
    "metrics AS (SELECT id, name, symbol, sharpe_ratio, mdd FROM metrics_t WHERE symbol IS NOT NULL)"
)


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ", ".join(ctes) + " " + body
