"""Column expressions used by the operators: text, numbers, money and seeded draws."""

from salesflow.functions.numbers import money, parse_double, parse_long, round_half_even
from salesflow.functions.text import pad_id, strip, title_case

__all__ = [
    "money", "parse_double", "parse_long", "round_half_even",
    "pad_id", "strip", "title_case",
]
