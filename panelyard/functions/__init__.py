"""Column expressions shared by every job (all JVM-side, codegen friendly)."""

from panelyard.functions.numbers import lenient_number, lenient_year, is_whole_year_text, as_value, as_year
from panelyard.functions.text import strip_edges, country_key, indicator_key, joined_key

__all__ = [
    "lenient_number", "lenient_year", "is_whole_year_text", "as_value", "as_year",
    "strip_edges", "country_key", "indicator_key", "joined_key",
]
