"""Select staged records and convert their JSON payloads to table columns."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.barriers import pushdown_barrier
from tripmart.functions.conversions import (
    EXPECTED_FORMATS,
    FLOAT,
    TEXT,
    INTEGER,
    convert_lossless_double,
    is_lossless_double,
    parse_text,
    parse_integer,
)
from tripmart.plans.datasets import Dataset
from tripmart.schemas import Columns, to_ddl
from tripmart.sources.stage import FILE_PATTERN

# Parent of every dataset's output folder, as it appears in the records' file paths.
OUTPUT_ROOT = "etl/spark/output"
# These columns identify a record.
POSITION_COLUMNS = ("run_date", "file_path", "row_no")

_NUMBER_TYPES = (INTEGER, FLOAT)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# Randomly generated after the payloads were written, so it will not collide with their contents.
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"
# In valid JSON, captures the text before the next number (skipping over strings), then the number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'


def in_stage(dataset: Dataset, output_root: str = OUTPUT_ROOT) -> Column:
    """Check whether a record's file is in the dataset's output folder or one of its subfolders."""
    return F.col("file_path").startswith(f"{output_root}/{dataset.output_folder}/")


def matches_pattern(pattern: str = FILE_PATTERN) -> Column:
    """Check whether a record's entire file path matches the regular expression."""
    return F.col("file_path").rlike(rf"(?s)\A(?:{pattern})\z")


def select_records(
    records: DataFrame,
    dataset: Dataset,
    output_root: str = OUTPUT_ROOT,
    pattern: str = FILE_PATTERN,
) -> DataFrame:
    """Return the records in the dataset's stage whose file path matches ``pattern``."""
    return records.filter(in_stage(dataset, output_root) & matches_pattern(pattern))


def parse_json_objects(
    records: DataFrame, json_sql: str, fields: Columns | None, output_column: str
) -> DataFrame:
    """Parse ``json_sql`` into ``output_column``, which is null unless it is exactly one JSON object.

    The result is a struct of ``fields``, or a string map of all fields if none are given.

    Spark stops parsing after the first JSON value. To detect trailing content, the input is
    wrapped in an array whose second element must be a sentinel. Both the array and the sentinel
    use a random key, so the input cannot close the array and inject its own sentinel.
    """
    element_type = (
        f"struct<{to_ddl({**fields, _SENTINEL_KEY: TEXT})}>"
        if fields
        else "map<string, string>"
    )
    prefix = f'{{"{_SENTINEL_KEY}":['
    suffix = f',{{"{_SENTINEL_KEY}":"end"}}]}}'
    envelope = F.concat(F.lit(prefix), F.expr(json_sql), F.lit(suffix))
    parsed = F.from_json(
        envelope,
        f"{_SENTINEL_KEY} array<{element_type}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    items = f"read.{_SENTINEL_KEY}"
    is_single_object = (
        f"read.unreadable IS NULL AND get({items}, 1)['{_SENTINEL_KEY}'] = 'end'"
    )
    return records.select("*", pushdown_barrier(parsed).alias("read")).selectExpr(
        "* EXCEPT (read)",
        f"IF({is_single_object}, get({items}, 0), NULL) AS {output_column}",
    )


def convert_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the dataset's typed table columns and a ``faults`` array of conversion errors.

    Each column is read from the top-level field of the same name (case-sensitive), and is null if
    that field is absent or null. ``faults`` is null for a loadable record. Otherwise it lists each
    column that failed to convert, or ``*`` if the payload is not a JSON object.
    """
    columns = dataset.table_columns
    value_exprs = (
        f"{_field_value_sql(name, data_type)} AS {name}"
        for name, data_type in columns.items()
    )
    typed = _read_fields(records, columns).selectExpr("*", *value_exprs)
    return typed.selectExpr(
        *records.columns, *columns, f"{_conversion_errors_sql(columns)} AS faults"
    )


def _read_fields(records: DataFrame, columns: Columns) -> DataFrame:
    """Parse each payload into ``plain`` or ``spelled``; both are null if it is not a JSON object.

    Nearly all records take the fast path (``plain``), where the JSON parser reads numbers directly.
    The few with quoted, fractional, very long or malformed numbers fall back to a second parse
    that reads every field as a string (``spelled``).
    """
    numeric_columns = {
        name: data_type
        for name, data_type in columns.items()
        if data_type in _NUMBER_TYPES
    }
    fast_path_schema = {
        name: FLOAT if name in numeric_columns else TEXT for name in columns
    }
    all_lossless = " AND ".join(
        is_lossless_double(f"quick.{name}", data_type)
        for name, data_type in numeric_columns.items()
    )
    parsed = parse_json_objects(
        records, "payload", fast_path_schema, "quick"
    ).selectExpr(
        "* EXCEPT (quick)", f"IF(({all_lossless}) IS NOT FALSE, quick, NULL) AS plain"
    )
    fallback_schema = dict.fromkeys(columns, TEXT)
    return parse_json_objects(
        parsed, "IF(plain IS NULL, payload, NULL)", fallback_schema, "spelled"
    )


def _field_text_sql(name: str, data_type: str) -> str:
    """Build SQL for the raw text of a field that still needs conversion."""
    if data_type in _NUMBER_TYPES:
        return f"spelled.{name}"
    return f"coalesce(plain.{name}, spelled.{name})"


def _preserve_number_literals_sql(name: str, text_sql: str) -> str:
    """Build SQL for a field's JSON text, preserving numeric literals exactly as written.

    Spark parses numbers with a fraction or exponent as doubles. If the value of ``text_sql`` may
    have been affected, the payload is reparsed with its numbers as sentinel-delimited strings.
    """
    wrapped = f"""regexp_replace(payload, r'{_NEXT_NUMBER_PATTERN}', '$1"<{_SENTINEL_KEY}$2{_SENTINEL_KEY}>"')"""
    field = f"from_json({wrapped}, '{name} {TEXT}').{name}"
    unwrapped = (
        f"""regexp_replace({field}, '"?<{_SENTINEL_KEY}|{_SENTINEL_KEY}>"?', '')"""
    )
    return f"IF(contains({text_sql}, '.') OR contains({text_sql}, 'Infinity'), {unwrapped}, {text_sql})"


def _field_value_sql(name: str, data_type: str) -> str:
    """Build SQL for a field's typed value, which is null if conversion fails."""
    text_sql = _field_text_sql(name, data_type)
    if data_type == TEXT:
        return _preserve_number_literals_sql(name, text_sql)
    if data_type == INTEGER:
        # Spark converts a JSON number with a fraction or exponent to a string via a double,
        # which loses precision. Reparse it as a decimal unless it is a plain integer.
        parsed = parse_integer(
            text_sql, exactly=f"from_json(payload, '{name} {INTEGER}').{name}"
        )
    else:
        parsed = parse_text(text_sql, data_type)
    if data_type in _NUMBER_TYPES:
        return f"IF(plain IS NULL, {parsed}, {convert_lossless_double(f'plain.{name}', data_type)})"
    return parsed


def _conversion_errors_sql(columns: Columns) -> str:
    """Build SQL for a record's array of conversion errors, or null if it has none."""
    checks = [
        ("*", "plain IS NULL AND spelled IS NULL", "'the payload is not a JSON object'")
    ]
    checks += [
        (
            name,
            f"{name} IS NULL AND {_field_text_sql(name, data_type)} IS NOT NULL",
            f"'expected {EXPECTED_FORMATS[data_type]}, found: ' || {_field_text_sql(name, data_type)}",
        )
        for name, data_type in columns.items()
        if data_type in EXPECTED_FORMATS
    ]
    has_errors = " OR ".join(f"({is_invalid})" for _, is_invalid, _ in checks)
    errors = ", ".join(
        f"IF({is_invalid}, struct('{name}' AS column_name, {message} AS message), NULL)"
        for name, is_invalid, message in checks
    )
    return f"IF({has_errors}, array_compact(array({errors})), NULL)"
