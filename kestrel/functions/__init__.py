"""Column expressions used by the jobs: tokens, vector arithmetic, seeded randomness, log times."""

from kestrel.functions.tokens import split_lines, split_tokens
from kestrel.functions.vectors import (
    add,
    dot,
    nearest_center,
    outer,
    outer_upper,
    scale,
    squared_distance,
    subtract,
)
from kestrel.functions.random import normal, random_bytes, uniform, uniform_int
from kestrel.functions.logtime import log_time_to_utc

__all__ = [
    "split_lines",
    "split_tokens",
    "add",
    "dot",
    "nearest_center",
    "outer",
    "outer_upper",
    "scale",
    "squared_distance",
    "subtract",
    "normal",
    "random_bytes",
    "uniform",
    "uniform_int",
    "log_time_to_utc",
]
