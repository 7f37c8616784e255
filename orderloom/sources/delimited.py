"""CSV support: a strict parser for raw input lines and lossless file reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import quoted
from orderloom.model import Table
from orderloom.operators.reuse import with_columns_evaluated_once
from orderloom.operators.sizes import rebalance_by_partition
from orderloom.sources.scans import scan

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes.
_FIELD = '(?:"(?:[^"]++|"")*+"|[^",]*+)'

# These options round-trip quotes, backslashes, line breaks, NULs and leading/trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable across tasks, so cap their size.
ROWS_PER_FILE = 1_000_000


def parse_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse the CSV record in ``line``, adding ``kind`` and the table's string columns.

    ``kind`` is ``data``, ``header``, ``blank`` or ``malformed``; only data lines have values.
    Spark's CSV parser is not used because it accepts stray quotes, which silently shift monetary
    amounts into the wrong column.
    """
    columns = table.text_columns
    record_regex = rf"^{_FIELD}(?:,{_FIELD}){{{len(columns) - 1}}}\z"
    # The capture group excludes enclosing quotes; only quoted fields can contain doubled quotes.
    field_regex = '\\G"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
    parsed_df = with_columns_evaluated_once(
        lines_df,
        _values=f"if(line RLIKE r'{record_regex}', regexp_extract_all(line || ',', r'{field_regex}'), NULL)",
    )
    kind_expr = f"""
        CASE WHEN line = '' THEN 'blank'
             WHEN _values IS NULL THEN 'malformed'
             WHEN _values = array({", ".join(map(quoted, columns))}) THEN 'header'
             ELSE 'data'
        END"""
    field_exprs = (
        f"""if(kind = 'data' AND _values[{index}] != '', replace(_values[{index}], '""', '"'), NULL)
            AS {name}"""
        for index, name in enumerate(columns)
    )
    return parsed_df.selectExpr("*", f"{kind_expr} AS kind").selectExpr(
        *lines_df.columns, "kind", *field_exprs
    )


def write_csv(df: DataFrame, path: str, folder_by: str) -> None:
    """Write CSV files with headers to a new path, partitioned by the ``folder_by`` column."""
    writer = rebalance_by_partition(df, folder_by).write.partitionBy(folder_by)
    writer.options(maxRecordsPerFile=ROWS_PER_FILE, **CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read CSV files with headers, as written by ``write_csv``, failing on malformed records."""
    return scan(spark, table, path, file_format="csv", mode="FAILFAST", **CSV_OPTIONS)
