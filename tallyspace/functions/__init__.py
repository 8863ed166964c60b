"""Column expressions shared by the operators."""

from tallyspace.functions.text import split_lines, split_words, drop_trailing_cr
from tallyspace.functions.vectors import sqdist, distance, normalized

__all__ = ["split_lines", "split_words", "drop_trailing_cr", "sqdist", "distance", "normalized"]
