"""Read JSON exports that contain one top-level array of objects per file.

Files are split at every closing brace, so an array of any size or formatting can be read in parallel and no task
holds more than one element at a time.
"""

from __future__ import annotations

import codecs
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    instr,
    is_valid_utf8,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    when,
)

from millrace.sources.schemas import Schema, to_ddl
from millrace.sources.text_records import (
    raise_parse_error,
    transition_result,
    read_records,
)

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}
# Extensions of files that Spark decompresses on read.
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zstd?)$"


def _with_state_transition(pieces: DataFrame) -> DataFrame:
    """Add the change in parser state and nesting depth for each fragment and its closing brace, ignoring braces in strings."""
    tokens_df = pieces.withColumn(
        "signs", regexp_replace("text", r'(?s)(?:[^"{\\]++|\\.?)++', "")
    )
    brace_counts_df = tokens_df.withColumns(
        {
            "braces": length(replace("signs", lit('"'))),
            "unquoted": length(regexp_replace("signs", '"[^"]*+"?', "")),
        }
    )
    quote_parity = (length("signs") - col("braces")) % 2
    from_outside_string = transition_result(
        quote_parity, col("unquoted") - (1 - quote_parity)
    )
    from_inside_string = transition_result(
        1 - quote_parity, col("braces") - col("unquoted") - quote_parity
    )
    return brace_counts_df.withColumn(
        "effect", array(from_outside_string, from_inside_string)
    )


def _parse(schema: Schema, records: DataFrame, files: DataFrame) -> DataFrame:
    text = col("text")
    is_first = col("number") == 1
    is_last = col("number") == col("pieces")

    def matches_prefix(first_pattern: str, subsequent_pattern: str) -> Column:
        return when(
            is_first, text.rlike(rf"\A{_WHITESPACE_PATTERN}{first_pattern}")
        ).otherwise(text.rlike(rf"\A{_WHITESPACE_PATTERN}{subsequent_pattern}"))

    # A closing brace after the last fragment can only be detected from the file size.
    remaining_bytes = col("file_size") - col("bytes") - col("pieces")
    ends_in_brace = remaining_bytes.isin(0, len(codecs.BOM_UTF8)) & ~col("file").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    is_element = (
        when(
            is_last
            & matches_prefix(
                rf"\[{_WHITESPACE_PATTERN}]{_WHITESPACE_PATTERN}\z",
                rf"]{_WHITESPACE_PATTERN}\z",
            )
            & ~ends_in_brace,
            False,
        )
        .when(
            ~is_last
            & matches_prefix(
                rf"\[{_WHITESPACE_PATTERN}\{{", rf",{_WHITESPACE_PATTERN}\{{"
            )
            & is_valid_utf8(text),
            True,
        )
        .otherwise(raise_parse_error("it is not exactly one UTF-8 array of objects"))
    )
    element = concat(substr(text, instr(text, "{")), lit("}"))
    parsed = from_json(
        element, to_ddl({**schema, "_malformed": "string"}), _STRICT_PARSE_OPTIONS
    )
    elements_df = records.join(files.drop("opening"), "file").filter(is_element)
    is_valid = when(isnull("_malformed"), True).otherwise(
        raise_parse_error("an element is malformed or mistyped")
    )
    return (
        elements_df.select("file", inline(array(parsed)))
        .filter(is_valid)
        .select(*schema)
    )


def read_json_arrays(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read one row per array element into a scratch table. Missing fields are null.

    Each file must contain exactly one array of objects, plus optional whitespace. Anything else raises an error that
    names the file.
    """
    return read_records(
        spark, path, "}", _with_state_transition, partial(_parse, schema)
    )
