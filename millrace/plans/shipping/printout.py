"""Format both shipping reports as lines of text from an existing warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    isnull,
    lit,
    replace,
    when,
)

from millrace.operators.rows import union_all
from millrace.plans.shipping.reports import build_star_reports
from millrace.plans.shipping.star import REPORT_SCHEMAS, shipping_warehouse
from millrace.sources.scratch import scratch_scope
from millrace.sources.tables import read_parquet, create_small_dataframe, write_table

# Report titles, in print order.
TITLES = {
    "freight_by_state": "Consulta 1 - Total de fretes em BRL por estado",
    "status_share_by_month": "Consulta 2 - Percentual de status por mes",
}

_ESCAPES = {"\t": r"\t", "\r": r"\r", "\n": r"\n"}
_COLUMN_WIDTH = 18
_COLUMN_SEPARATOR = "  "
_VALUE_SCHEMA = {
    name: data_type
    for schema in REPORT_SCHEMAS.values()
    for name, data_type in schema.items()
    if name != "report_order"
}
_HEADING_SCHEMA = {
    "line_number": "bigint",
    "report": "int",
    "kind": "string",
    "line": "string",
}
_LINE_SCHEMA = {
    "line_number": "bigint",
    "report": "int",
    "kind": "string",
    **_VALUE_SCHEMA,
    "line": "string",
}


def _format_cell(name: str) -> Column:
    """Format a column as right-aligned, single-line text without truncating it."""
    text = (
        format_string("%.2f", name)
        if _VALUE_SCHEMA[name] == "double"
        else col(name).cast("string")
    )
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return format_string(
        f"%{_COLUMN_WIDTH}s", when(isnull(name), "NULL").otherwise(text)
    )


def build_report_lines(reports: dict[str, DataFrame]) -> DataFrame:
    """Build each report's title, header and data lines, numbered across reports and with the source values retained."""
    line_dfs, line_offset = [], 0
    for report_number, (name, title) in enumerate(TITLES.items(), 1):
        report_df, display_columns = reports[name], [
            column for column in REPORT_SCHEMAS[name] if column in _VALUE_SCHEMA
        ]
        header = _COLUMN_SEPARATOR.join(
            column.rjust(_COLUMN_WIDTH) for column in display_columns
        )
        headings = [
            (line_offset + 1, report_number, "title", title),
            (line_offset + 2, report_number, "header", header),
        ]
        line_columns = {
            "line_number": col("report_order") + line_offset + len(headings),
            "report": lit(report_number),
            "kind": lit("row"),
            "line": concat_ws(_COLUMN_SEPARATOR, *map(_format_cell, display_columns)),
        }
        line_dfs += [
            create_small_dataframe(report_df.sparkSession, headings, _HEADING_SCHEMA),
            report_df.withColumns(line_columns),
        ]
        line_offset += len(headings) + report_df.count()

    def align_to_line_schema(df: DataFrame) -> DataFrame:
        missing_columns = {
            name: lit(None).cast(data_type)
            for name, data_type in _LINE_SCHEMA.items()
            if name not in df.columns
        }
        return df.withColumns(missing_columns).select(*_LINE_SCHEMA)

    return union_all(map(align_to_line_schema, line_dfs))


def read_report_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the `lines` table written by `run_shipping_reports`."""
    return read_parquet(spark, f"{output}/lines", _LINE_SCHEMA)


@scratch_scope()
def run_shipping_reports(spark: SparkSession, warehouse: str, output: str) -> None:
    """Print both reports from an existing shipping warehouse, in full and in order, and save the printed lines.

    Reads only the star schema and does not modify the warehouse. Writes the `lines` table and the `text` directory
    under `output`, with text file names that sort in line order. A rerun overwrites both.
    """
    lines_df = build_report_lines(
        build_star_reports(shipping_warehouse(spark, warehouse))
    )
    text_df = (
        write_table(lines_df.orderBy("line_number"), f"{output}/lines")
        .orderBy("line_number")
        .select("line")
    )
    text_df.write.mode("overwrite").text(f"{output}/text")
    for (line,) in text_df.toLocalIterator():
        print(line)
