"""SQL text fragments for the reference SQL of the jobs (portable DuckDB dialect).

The reference SQL states, independently of the Spark plans, what several
jobs return; tests run it over the same tables and compare. The fragments
spell the lenient parsing rules in SQL.
"""

from __future__ import annotations

# Edge whitespace: Unicode white space plus U+001C..U+001F.
_WS = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def upper(x: str) -> str:
    """Upper case as Spark writes it (sharp s becomes SS)."""
    return f"replace(upper({x}), 'ẞ', 'SS')"


def number(x: str) -> str:
    s = strip(f"CAST({x} AS VARCHAR)")
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({s} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({s}), '[+-]?inf(inity)?') "
        f"THEN CASE WHEN {s} LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END)"
    )


def year(x: str) -> str:
    n = number(x)
    return f"(CASE WHEN {n} = floor({n}) AND abs({n}) < 2147483648 THEN CAST({n} AS INTEGER) END)"


def real(x: str) -> str:
    """A double column with NaN as null."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"
