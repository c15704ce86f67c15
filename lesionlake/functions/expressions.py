"""Helpers for building column expressions as Spark SQL strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Format text as an SQL string literal. Braces are escaped to prevent ``${name}`` variable substitution."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def double(number: float | None) -> str:
    """Format a number as an SQL double at full precision. Supports NaN and infinities."""
    return "CAST(NULL AS DOUBLE)" if number is None else f"double('{float(number)!r}')"


def column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword for ``select`` or ``agg``, e.g. ``named_columns(n_rows="count(*)")``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def struct(**fields: str) -> str:
    """Build a struct with one field per keyword argument."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def array(elements: Iterable[object]) -> str:
    """Build an array from expressions or numbers."""
    return f"array({', '.join(map(str, elements))})"


def optimizer_barrier(expr: str) -> str:
    """Wrap an expensive expression in a generator so that predicate pushdown cannot duplicate its evaluation."""
    return f"explode(array({expr}))"


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return f"(abs({number}) < double('inf'))"


def has_no_nulls(values: str) -> str:
    """Check that a non-empty float or double array contains no nulls or NaN.

    ``array_contains`` returns null if there is no match and the array contains a null. Unlike ``forall``,
    it keeps the enclosing filter in whole-stage codegen.
    """
    return f"(array_contains({values}, float('nan')) <=> false)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, 86400000000)) DIV 86400000000))"


def uniform(low: float, high: float, *inputs: str) -> str:
    """Sample a uniform value by hashing ``inputs``, so it is deterministic across retries and repartitioning."""
    fraction = (
        f"shiftrightunsigned(xxhash64({', '.join(inputs)}), 11) / {double(2**53)}"
    )
    return f"({double(low)} + {double(high - low)} * ({fraction}))"
