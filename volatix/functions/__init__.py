"""Column expressions used by the jobs."""

from volatix.functions.numeric import (
    MISSING_TOKENS,
    is_finite,
    nan_to_null,
    safe_divide,
    sheet_number,
    sheet_number_unparseable,
    zero_non_finite,
)
from volatix.functions.volatility import (
    BAND_EDGES_30,
    BAND_EDGES_90,
    LARGE_MOVE_CUTOFF,
    change_ratio,
    large_move_flag,
    utc_date,
    volatility_band,
    volatility_label,
)

__all__ = [
    "MISSING_TOKENS",
    "BAND_EDGES_30",
    "BAND_EDGES_90",
    "LARGE_MOVE_CUTOFF",
    "change_ratio",
    "is_finite",
    "large_move_flag",
    "nan_to_null",
    "safe_divide",
    "sheet_number",
    "sheet_number_unparseable",
    "utc_date",
    "volatility_band",
    "volatility_label",
    "zero_non_finite",
]
