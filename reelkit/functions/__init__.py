"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from reelkit.functions.columns import (
    cast_list,
    clean_title,
    epoch_seconds,
    half_star,
    in_rating_range,
    keyed_unit_hash,
    pipe_list,
    runtime_number,
    seconds_to_timestamp,
    title_year,
)

__all__ = [
    "cast_list",
    "clean_title",
    "epoch_seconds",
    "half_star",
    "in_rating_range",
    "keyed_unit_hash",
    "pipe_list",
    "runtime_number",
    "seconds_to_timestamp",
    "title_year",
]
