"""Strict parser for CSV extracts with headers that reports why each invalid line is rejected.

Spark's CSV reader repairs unclosed quotes, supports only one null token and parses ``1e3`` or ``1d`` as
numbers, so it cannot distinguish malformed lines from valid ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sqltext
from holdfast.functions.text import DECIMAL_PATTERN
from holdfast.plans.lineage import evaluate_once
from holdfast.schema import ID

# Values parsed as null. Matching is case-sensitive because "none" is a valid internet service.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "None", "NULL", "null")

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_INTEGER_PATTERN = r"\A-?[0-9]+(\.0+)?\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


@dataclass(frozen=True)
class CsvDialect:
    """Optional CSV syntax an exporter may use: quotes inside unquoted fields and scientific notation."""

    bare_quotes: bool = False
    exponents: bool = False


PLAIN_DIALECT = CsvDialect()
SNAPSHOT_DIALECT = CsvDialect(bare_quotes=True, exponents=True)


def parse_lines(
    lines_df: DataFrame,
    dtypes: dict[str, str],
    key_column: str = ID,
    dialect: CsvDialect = PLAIN_DIALECT,
) -> DataFrame:
    """Parse and validate each line against ``dtypes``, skipping empty lines and headers.

    Returns ``line_no``, ``file_name`` and the typed columns. Invalid lines also have their
    ``raw_line`` and a rejection ``reason``.
    """
    columns = list(dtypes)
    line = F.col("raw_line")
    unquoted_pattern = '(?!")[^,]*+' if dialect.bare_quotes else '[^",]*+'
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")),
        F.lit(rf"\G(?:{_QUOTED_FIELD_PATTERN}|{unquoted_pattern}),"),
        0,
    )
    cast_exprs = [
        f"{_cast_field_sql(i, dtypes[name], dialect)} AS {sqltext.quoted(name)}"
        for i, name in enumerate(columns)
    ]
    parsed_df = (
        lines_df.filter(~line.isin("", ",".join(columns)))
        .withColumn("tokens", evaluate_once(tokens))
        .withColumn(
            "fields",
            evaluate_once(
                F.transform(F.transform("tokens", _unquote), _nullify_null_tokens)
            ),
        )
        .selectExpr("*", *cast_exprs)
    )
    invalid_number_cases = " ".join(
        f"WHEN fields[{i}] IS NOT NULL AND {sqltext.quoted(name)} IS NULL THEN {sqltext.string(f'bad {name}')}"
        for i, name in enumerate(columns)
        if dtypes[name] != "string"
    )
    reason_sql = f"""CASE
        WHEN length(array_join(tokens, '')) <= length(raw_line) THEN 'bad quoting'
        WHEN size(fields) != {len(columns)} THEN 'wrong number of fields'
        WHEN {sqltext.quoted(key_column)} IS NULL THEN {sqltext.string(f"no {key_column}")}
        {invalid_number_cases} END"""
    return parsed_df.withColumn("reason", F.expr(reason_sql)).selectExpr(
        "line_no",
        "file_name",
        "reason",
        "if(reason IS NULL, NULL, raw_line) AS raw_line",
        *map(sqltext.quoted, columns),
    )


def accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return parsed_df.filter("reason IS NULL").drop("file_name", "reason", "raw_line")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source file, line number and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "raw_line"
    )


def _unquote(token: Column) -> Column:
    unescaped = F.replace(
        F.substring(token, 2, F.length(token) - 3), F.lit('""'), F.lit('"')
    )
    return F.when(token.startswith('"'), unescaped).otherwise(
        F.substring(token, 1, F.length(token) - 1)
    )


def _nullify_null_tokens(field: Column) -> Column:
    return F.when(~field.isin(*NULL_TOKENS), field)


def _cast_field_sql(position: int, dtype: str, dialect: CsvDialect) -> str:
    field = f"get(fields, {position})"
    number = f"try_cast({field} AS double)"
    if dtype == "int":
        cases = f"WHEN {field} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast(substring_index({field}, '.', 1) AS int)"
        if dialect.exponents:
            is_scientific_int = f"{field} ILIKE '%e%' AND {field} RLIKE r'{_DECIMAL_PATTERN}' AND {number} % 1 = 0"
            cases += f" WHEN {is_scientific_int} THEN try_cast({number} AS int)"
        return f"CASE {cases} END"
    if dtype == "double":
        pattern = _DECIMAL_PATTERN if dialect.exponents else DECIMAL_PATTERN
        return f"if({field} RLIKE r'{pattern}' AND abs({number}) < double('inf'), {number}, NULL)"
    return field
