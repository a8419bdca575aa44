"""Conversion of staged values to the four column types of the warehouse tables.

Spark's built-in casts are lenient: they accept ``'1d'`` as a number and ``'2023'`` as a timestamp.
To avoid silent coercion, strings are first validated against a strict pattern. Tables have dozens
of columns, so conversions are built as SQL strings that Spark parses in one call. None depends on
``spark.sql.ansi.enabled``.
"""

INTEGER = "decimal(38,0)"
FLOAT = "double"
TEXT = "string"
TIMESTAMP = "timestamp_ntz"

# Accepted format for each type, used in error messages. String columns accept any value.
EXPECTED_FORMATS = {
    INTEGER: "a number of at most 38 whole digits",
    FLOAT: "a finite number",
    TIMESTAMP: "a valid time written yyyy-MM-dd HH:mm:ss[.ffffff]",
}

_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+\z"
_SHORT_INTEGER_PATTERN = r"\A-?(?:0|[1-9]\d{0,14}+)(?:\.0)?+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def _is_finite(expr: str) -> str:
    return f"abs({expr}) < double('Infinity')"


def parse_text(expr: str, data_type: str) -> str:
    """Return SQL that parses the string ``expr`` as ``data_type``, yielding null if invalid.

    Numbers must use JSON syntax. Integer conversion rounds half away from zero.
    """
    if data_type == TEXT:
        return expr
    cast = f"try_cast({expr} AS {data_type})"
    if data_type == TIMESTAMP:
        return f"CASE WHEN {expr} RLIKE r'{_TIMESTAMP_PATTERN}' THEN {cast} END"
    if data_type == FLOAT:
        return f"CASE WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' AND {_is_finite(cast)} THEN {cast} END"
    return parse_integer(expr, exactly=cast)


def parse_integer(expr: str, exactly: str) -> str:
    """Return SQL that parses ``expr`` as an integer, with ``exactly`` as the exact SQL fallback.

    Short integers take a fast path without decimal arithmetic. Extreme magnitudes must bypass it
    too: rounding 1e-999999999 exactly would run out of memory.
    """
    double = f"try_cast({expr} AS {FLOAT})"
    return f"""CASE
        WHEN {expr} RLIKE r'{_SHORT_INTEGER_PATTERN}' THEN {convert_lossless_double(double, INTEGER)}
        WHEN {expr} RLIKE r'{_NUMBER_PATTERN}'
            THEN CASE WHEN abs({double}) < 0.1D THEN 0 WHEN abs({double}) <= 1e38 THEN {exactly} END
    END"""


def is_lossless_double(expr: str, data_type: str) -> str:
    """Return SQL that checks whether the double ``expr`` has the precision ``data_type`` needs."""
    if data_type == FLOAT:
        return _is_finite(expr)
    return f"abs({expr}) < 1e15 AND {expr} = rint({expr})"


def convert_lossless_double(expr: str, data_type: str) -> str:
    """Return SQL that converts a double satisfying :func:`is_lossless_double` to ``data_type``."""
    return expr if data_type == FLOAT else f"CAST(CAST({expr} AS bigint) AS {INTEGER})"


def convert_or_fail(column: str, source_type: str, target_type: str) -> str:
    """Return SQL that converts ``column`` to ``target_type`` and fails the job on invalid values.

    Nulls are preserved. When converting floats to integers, NaN and infinities also become null.
    """
    if source_type == target_type:
        return column
    is_integer = source_type in ("tinyint", "smallint", "int", "bigint")
    if target_type == TEXT or (is_integer and target_type != TIMESTAMP):
        return f"CAST({column} AS {target_type})"

    is_float = source_type in ("float", "double")
    is_fractional = is_float or source_type.startswith("decimal")
    is_temporal = source_type in ("date", "timestamp")
    if source_type == TEXT:
        converted = parse_text(column, target_type)
    elif is_temporal if target_type == TIMESTAMP else is_fractional:
        converted = f"try_cast({column} AS {target_type})"
    else:
        converted = f"CAST(NULL AS {target_type})"
    has_value = (
        _is_finite(column)
        if is_float and target_type == INTEGER
        else f"{column} IS NOT NULL"
    )
    error_message = f"'{column} must be {EXPECTED_FORMATS[target_type]}, not ' || CAST({column} AS string)"
    return f"CASE WHEN {has_value} THEN coalesce({converted}, raise_error({error_message})) END"
