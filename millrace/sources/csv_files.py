"""Lossless reading and writing of UTF-8 CSV files with a header."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    is_valid_utf8,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from millrace.errors import SourceError
from millrace.sources.schemas import Schema, to_ddl
from millrace.sources.scratch import materialize
from millrace.sources.text_records import (
    raise_parse_error,
    transition_result,
    read_records,
)

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}

# A cell is quoted if it starts with a quote. In unquoted cells, quotes are literal characters.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_CELL_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'


def _with_state_transition(lines: DataFrame) -> DataFrame:
    """Add each line's parser state transition, based on whether it opens a multiline quoted value or could end such a record."""
    text = col("text")
    opens_quote = text.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}")
    ends_record = text.rlike(rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_CELL_PATTERN})*+\r?\z')
    flagged_df = lines.withColumns(
        {
            "opens": text.contains('"') & opens_quote,
            "closes": text.contains('"') & ends_record,
        }
    )
    open_flag = col("opens").cast("int")
    close_flag = col("closes").cast("int")
    transitions = array(
        transition_result(open_flag, open_flag),
        transition_result(1 - close_flag, -close_flag),
    )
    return flagged_df.withColumn(
        "effect", when(open_flag + close_flag > 0, transitions)
    )


def _strip_line_ending(name: str) -> Column:
    """Strip a trailing carriage return, but only if the file's header ends in CRLF."""
    return expr(
        rf"if(crlf AND endswith({name}, '\r'), left({name}, length({name}) - 1), {name})"
    )


def _split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes. Return null if the record is malformed."""
    cells = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CELL_PATTERN}),"))
    is_well_formed = record.rlike(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z")
    return when(~record.contains('"'), split(record, ",")).when(is_well_formed, cells)


def _unquote_cell(cell: Column) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def _parse_headers(files: DataFrame, schema: Schema) -> DataFrame:
    """Parse each header into its line ending, column count (`width`) and 1-based schema column positions (`places`)."""
    column_names = transform(
        _split_cells(_strip_line_ending("opening")),
        lambda cell: lower(_unquote_cell(cell)),
    )
    headers_df = files.withColumn("crlf", col("opening").endswith("\r")).withColumn(
        "names", column_names
    )
    positions = array(
        *(
            zeroifnull(array_position("names", name.lower())).cast("int")
            for name in schema
        )
    )
    layouts_df = materialize(
        headers_df.select(
            "file", "crlf", size("names").alias("width"), positions.alias("places")
        )
    )
    if invalid_header := layouts_df.filter("array_contains(places, 0)").first():
        missing_columns = [
            name
            for name, position in zip(schema, invalid_header.places)
            if not position
        ]
        raise SourceError(
            f"{invalid_header.file}: the header lacks {', '.join(missing_columns)}"
        )
    return layouts_df


def _cast_cell(cell: Column, name: str, data_type: str) -> Column:
    value = coalesce(
        cell.try_cast(data_type),
        raise_parse_error(f"a value of {name} is not of type {data_type}"),
    )
    return when(cell != "", value).alias(name)


def _parse(
    schema: Schema, origin: str | None, records: DataFrame, files: DataFrame
) -> DataFrame:
    rows_df = records.join(_parse_headers(files, schema), "file").withColumn(
        "text", _strip_line_ending("text")
    )
    cells = when(is_valid_utf8("text"), _split_cells(col("text"))).otherwise(
        raise_parse_error("a row is not valid UTF-8")
    )
    validated_cells = when(size("cells") == col("width"), col("cells")).otherwise(
        raise_parse_error("a row is malformed")
    )
    selected_cells = {
        f"_{index}": expr(f"element_at(cells, places[{index}])")
        for index in range(len(schema))
    }
    origin_columns = [struct("file", "number").alias(origin)] if origin else []
    return (
        rows_df.filter("number > 1 AND text != ''")
        .withColumn("cells", cells)
        .withColumn("cells", validated_cells)
        .withColumns(selected_cells)
        .withColumns({cell: _unquote_cell(col(cell)) for cell in selected_cells})
        .select(
            *(
                _cast_cell(col(cell), *field)
                for cell, field in zip(selected_cells, schema.items())
            ),
            *origin_columns,
        )
    )


def read_csv(
    spark: SparkSession, path: str, schema: Schema, origin: str | None = None
) -> DataFrame:
    """Read the declared columns from CSV files into a scratch table. Empty cells are null; empty lines are skipped.

    The header, line ending (LF or CRLF) and byte order mark are detected per file. Columns are matched by name,
    regardless of order or case, and extra columns are ignored. An empty file, a missing column, an unclosed quote or a
    row with invalid encoding, types or structure raises an error that names the file. File size does not affect parsing.

    If set, `origin` names an extra struct column holding the row's source `file` and starting line `number`.
    """
    return read_records(
        spark, path, "\n", _with_state_transition, partial(_parse, schema, origin)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Create or replace a directory of CSV files. Nulls are written as empty cells, and empty strings are quoted."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the output of `write_csv`, distinguishing nulls from empty strings."""
    # With the default `nullValue` (an empty string), Spark would also read quoted empty strings as null.
    return (
        spark.read.schema(to_ddl(schema))
        .options(**_STRICT_READ_OPTIONS)
        .csv(path, nullValue=uuid.uuid4().hex)
    )
