"""Column-expression helpers: vectors, seeded starts and text formats."""
from rankfactor.functions.text import (
    double_text,
    pair_line,
    stripped,
    to_double,
    to_long,
    trimmed_lower,
    vector_line,
)
from rankfactor.functions.vectors import all_finite, dot, projected_step, scale, sum_vectors

__all__ = [
    "all_finite",
    "dot",
    "double_text",
    "pair_line",
    "projected_step",
    "scale",
    "stripped",
    "sum_vectors",
    "to_double",
    "to_long",
    "trimmed_lower",
    "vector_line",
]
