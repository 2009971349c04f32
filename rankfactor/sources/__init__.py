"""Readers and writers: text line files, typed tables and saved models."""

from rankfactor.sources.factors import factor_model, malformed_factor_lines, parse_factor_lines, read_factors
from rankfactor.sources.text_files import read_text_lines

__all__ = [
    "factor_model",
    "parse_factor_lines",
    "read_factors",
    "read_text_lines",
]
