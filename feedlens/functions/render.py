"""Expressions that compare two images of a cell and render them as text.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row. Each expression is written as Spark
SQL text over a column reference and parsed once with ``F.expr``: a report
renders many cells, and one parse per cell is far cheaper to build than the
same expression assembled call by call.

References are SQL text such as ``ref("_old", "credit_limit")``, which
quotes every part, so names with dots, spaces or backticks are taken literally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARROW = " -> "

# A number in scientific form, as Java or a %e format prints it: sign, leading
# digit, optional fraction, exponent ("1.0E7", "1.2345e+21", "1e-05").
_SCIENTIFIC = "^(-?)([0-9])(?:[.]([0-9]+))?[eE][+]?(-?[0-9]+)$"
# Java's shortest-digit printing is exact up to 15 significant digits; beyond
# that, older JVMs can print more digits than needed (1.2345E21 as
# 1.2344999999999999E21), so those values get a search for the shortest form.
_EXACT_DIGITS = 15


def ref(*parts: str) -> str:
    """SQL reference to a column or a struct field, each part quoted: ref("_old", "a.b") -> `_old`.`a.b`."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def quoted(name: str) -> Column:
    """A column reference that treats dots, spaces and backticks in `name` literally."""
    return F.expr(ref(name))


def packed(names: Sequence[str]) -> Column:
    """A struct of the named columns, each field keeping its column's name."""
    return F.expr("struct(" + ", ".join(ref(n) for n in names) + ")")


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _expand_sql(sci: str) -> str:
    """Scientific text to plain decimal text with at least one digit after the point."""
    pat = _literal(_SCIENTIFIC)
    sign = f"regexp_extract({sci}, {pat}, 1)"
    digits = f"concat(regexp_extract({sci}, {pat}, 2), regexp_replace(regexp_extract({sci}, {pat}, 3), '0+$', ''))"
    exp = f"cast(regexp_extract({sci}, {pat}, 4) AS INT)"
    # Positive exponent: the point moves right by `exp` places, padding with zeros.
    big = (
        f"concat({sign}, substring(rpad({digits}, {exp} + 1, '0'), 1, {exp} + 1), '.', "
        f"CASE WHEN length({digits}) > {exp} + 1 THEN substring({digits}, {exp} + 2) ELSE '0' END)"
    )
    # Negative exponent: zeros go between the point and the digits.
    small = f"concat({sign}, '0.', repeat('0', -{exp} - 1), {digits})"
    return f"(CASE WHEN {exp} >= 0 THEN {big} ELSE {small} END)"


def plain_double_sql(column: str) -> str:
    """SQL rendering a double in its shortest digits with a decimal point and no exponent.

    4.7 -> '4.7', 10.0 -> '10.0', 1.0E7 -> '10000000.0', 1.5E-4 -> '0.00015'.
    NaN and infinities keep Spark's spelling.
    """
    x = f"CAST({column} AS DOUBLE)"
    s = f"CAST({x} AS STRING)"
    significant = f"regexp_replace(regexp_replace(regexp_replace({s}, 'E.*$', ''), '[^0-9]', ''), '^0+', '')"
    # The fewest significant digits (1 to 17) that read back as the same double.
    shortest = (
        f"element_at(filter(transform(sequence(0, 16), digits_p -> "
        f"format_string(concat('%.', CAST(digits_p AS STRING), 'e'), {x})), "
        f"text_t -> CAST(text_t AS DOUBLE) = {x}), 1)"
    )
    # Most values print short and plain; that text is already the answer.
    # Text shorter than 17 characters cannot hold more than 15 significant
    # digits, so only longer text needs the digit count and the search.
    return (
        f"(CASE WHEN length({s}) < {_EXACT_DIGITS + 2} AND NOT contains({s}, 'E') THEN {s}"
        f" WHEN length({significant}) > {_EXACT_DIGITS} THEN {_expand_sql(shortest)}"
        f" WHEN contains({s}, 'E') THEN {_expand_sql(s)}"
        f" ELSE {s} END)"
    )


def value_sql(column: str, dtype: T.DataType) -> str:
    """SQL text form of one cell.

    Decimals keep their full scale, dates print as yyyy-MM-dd, timestamps as
    yyyy-MM-dd HH:mm:ss with any fraction, lists as [a, b] and structs as
    {a, b}, with NULLs inside printed as null. Doubles never use an exponent.
    """
    if isinstance(dtype, T.DoubleType):
        return plain_double_sql(column)
    if isinstance(dtype, T.FloatType):
        s = f"CAST({column} AS STRING)"
        return f"(CASE WHEN contains({s}, 'E') THEN {_expand_sql(s)} ELSE {s} END)"
    return f"CAST({column} AS STRING)"


def _contains_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _contains_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_contains_map(f.dataType) for f in dtype.fields)
    return False


def comparable_sql(column: str, dtype: T.DataType) -> str:
    """A form of the cell that supports equality.

    Maps have no equality in Spark; a top-level map is compared through its
    entries sorted by key. Maps nested inside lists or structs are rejected.
    """
    if isinstance(dtype, T.MapType):
        if _contains_map(dtype.keyType) or _contains_map(dtype.valueType):
            raise ValueError("maps nested inside maps cannot be compared")
        return f"array_sort(map_entries({column}))"
    if _contains_map(dtype):
        raise ValueError(f"a map nested inside {dtype.simpleString()} cannot be compared")
    return column


def differs_sql(old: str, new: str, dtype: T.DataType) -> str:
    """True when both values are non-NULL and differ; NULL (treated as false) otherwise.

    A change to or from NULL is deliberately not a change. Doubles compare by
    value, so 0.0 equals -0.0 and NaN equals NaN.
    """
    return f"({comparable_sql(old, dtype)} <> {comparable_sql(new, dtype)})"


def change_sql(old: str, new: str, dtype: T.DataType) -> str:
    """'old -> new' when the cell changed, else the empty string."""
    text = f"concat({value_sql(old, dtype)}, {_literal(ARROW)}, {value_sql(new, dtype)})"
    return f"(CASE WHEN {differs_sql(old, new, dtype)} THEN {text} ELSE '' END)"


def render_value(column: str, dtype: T.DataType) -> Column:
    """The text form of the cell at SQL reference `column`."""
    return F.expr(value_sql(column, dtype))


def plain_double_text(column: str) -> Column:
    """A double at SQL reference `column` in shortest plain digits (see `plain_double_sql`)."""
    return F.expr(plain_double_sql(column))


def differs(old: str, new: str, dtype: T.DataType) -> Column:
    """True when the cells at `old` and `new` are both non-NULL and differ (see `differs_sql`)."""
    return F.expr(differs_sql(old, new, dtype))


def render_change(old: str, new: str, dtype: T.DataType) -> Column:
    """'old -> new' for the cells at `old` and `new` when they differ, else ''."""
    return F.expr(change_sql(old, new, dtype))


def any_differs(pairs: Sequence[tuple[str, str, T.DataType]]) -> Column:
    """True when some pair of cells differs, as one OR over all of them."""
    terms = [f"coalesce({differs_sql(o, n, t)}, false)" for o, n, t in pairs]
    if not terms:
        raise ValueError("no tracked column to compare")
    return F.expr("(" + " OR ".join(terms) + ")")


def key_text(cols: Sequence[tuple[str, T.DataType]], sep: str = "|") -> Column:
    """Key values rendered as text and joined by `sep`, in the order given."""
    return F.expr(f"concat_ws({_literal(sep)}, " + ", ".join(value_sql(c, t) for c, t in cols) + ")")
