"""Reusable DataFrame operators."""

from volatix.operators.encoding import category_dictionary, encode_with_dictionary
from volatix.operators.rolling import rolling_stddev, sequence_chunks, time_chunks
from volatix.operators.scaling import fit_scaling, scaled
from volatix.operators.split import exact_holdout

__all__ = [
    "category_dictionary",
    "encode_with_dictionary",
    "exact_holdout",
    "fit_scaling",
    "rolling_stddev",
    "scaled",
    "sequence_chunks",
    "time_chunks",
]
