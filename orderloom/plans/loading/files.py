"""Load source CSV files with line-level reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import exprs
from orderloom.model import EXTRACT, FILE_LINES, Table
from orderloom.operators.digests import compute_digest
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import POSITION, as_ordered, sort_with_position
from orderloom.operators.reuse import run_concurrently, share, union_by_name
from orderloom.plans.loading.load import (
    QUARANTINE,
    LoadResult,
    checked_load,
    skipped_result,
)
from orderloom.plans.loading.migrations import ADDED_COUNTS, read_added_rows
from orderloom.plans.loading.setup import create_store
from orderloom.sources.delimited import parse_lines
from orderloom.sources.folders import new_folder_path
from orderloom.sources.scans import empty_strings_to_null, empty_table, save
from orderloom.sources.store import Store
from orderloom.sources.tables import Tables, table_path

FILE_LINEAGE = {"file_name": "string", "line_no": "bigint"}

# Tables for non-data lines: malformed lines with their raw text, and headers and blank lines.
MALFORMED_LINES = FILE_LINES.renamed("malformed_lines")
SKIPPED_LINES = Table("skipped_lines").with_columns(**FILE_LINEAGE, kind="string")


def as_extract(df: DataFrame, batch_id: int = 1, first_seq: int = 1) -> DataFrame:
    """Convert any source with just the 17 text columns, such as a database table, to an extract.

    Rows are numbered in read order and materialised to keep the numbering stable.
    """
    strings_df = df.selectExpr(
        *(f"string({name}) AS {name}" for name in EXTRACT.text_columns)
    )
    numbered = as_ordered(strings_df).numbered("place")
    extract = numbered.selectExpr(
        "*",
        f"place - 1 + {first_seq}L AS src_seq",
        f"{batch_id}L AS batch_id",
        "timestamp(NULL) AS recorded_at",
    )
    return empty_strings_to_null(extract, EXTRACT)


def lines_as_extract(lines: DataFrame, extract: DataFrame) -> DataFrame:
    """Parse data lines into rows numbered after those of ``extract``, one new batch per file."""
    max_ids = extract.selectExpr(
        "coalesce(max(src_seq), 0)", "coalesce(max(batch_id), 0)"
    ).first()
    ordered = sort_with_position(lines.distinct(), list(FILE_LINEAGE))
    file_starts = ordered.rows.groupBy("file_name").agg(
        *exprs(f"min({POSITION}) AS {POSITION}")
    )
    files = (
        ordered.reduced_to(file_starts)
        .with_earlier(sums={"earlier_files": "1"})
        .drop(POSITION)
    )
    numbered = lookup_join(
        ordered.numbered("place"), files, "file_name", "line_no", like=lines
    )
    return (
        parse_lines(numbered, EXTRACT)
        .filter("kind = 'data'")
        .selectExpr(
            f"place + {max_ids[0]}L AS src_seq",
            f"earlier_files + 1 + {max_ids[1]}L AS batch_id",
            "timestamp(NULL) AS recorded_at",
            *EXTRACT.text_columns,
            *FILE_LINEAGE,
        )
    )


def load_lines(
    store: Store, lines: DataFrame, load_id: str | None = None
) -> LoadResult:
    """Load source lines in file and line order. Idempotent in the same way as ``load_extract``."""
    ordered = sort_with_position(lines.distinct(), list(FILE_LINEAGE))
    digest = compute_digest(ordered.rows.drop(POSITION))
    if existing_load_id := store.applied_by(digest, load_id):
        return skipped_result(existing_load_id)
    change = store.begin(load_id or store.new_id("load"))
    numbered = ordered.numbered("src_seq")
    parsed = share(parse_lines(numbered.drop(POSITION), EXTRACT))
    extract = parsed.filter("kind = 'data'").drop("line", "kind")
    with checked_load(change, extract, lineage=FILE_LINEAGE) as load:
        run_concurrently(
            store.spark,
            load.write_all,
            lambda: change.append(MALFORMED_LINES, parsed.filter("kind = 'malformed'")),
            lambda: change.append(
                SKIPPED_LINES, parsed.filter("kind IN ('header', 'blank')")
            ),
        )
        change.commit(digest=digest)
    return LoadResult(change.id, is_new=True)


def reconcile_file_lines(store: Store, load_id: str) -> DataFrame:
    """Count each file's skipped, malformed, rejected and loaded rows in the committed tables."""
    exclusion_tables = {
        "skipped_lines": SKIPPED_LINES,
        "malformed_lines": MALFORMED_LINES,
        "rejected_rows": QUARANTINE.with_columns(**FILE_LINEAGE),
    }
    excluded = (
        store.read(table, [load_id]).selectExpr("file_name", f"true AS {name}")
        for name, table in exclusion_tables.items()
    )
    lines = union_by_name(
        [*excluded, *read_added_rows(store, load_id, file_name="string")]
    )
    return lines.groupBy("file_name").agg(
        *exprs(
            *(f"count({name}) AS {name}" for name in exclusion_tables),
            *ADDED_COUNTS,
            "sum(order_total_amount) AS order_total",
        )
    )


def read_extract_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate source lines and parse them into the extract's columns.

    Writes ``out_dir/lines`` in one pass, partitioned by kind: ``kind=data`` is the staging
    table, and ``kind=malformed`` is the quarantine, where ``line`` holds the raw text.
    """
    lines = Tables(spark, data_dir).read_raw(FILE_LINES)
    parsed = parse_lines(lines.distinct(), EXTRACT)
    result_cols = parsed.drop("line").columns
    output = parsed.selectExpr(
        *result_cols, "if(kind = 'malformed', line, NULL) AS line"
    )
    return save(
        output, f"{out_dir or new_folder_path(spark, 'landing')}/lines", "kind"
    ).selectExpr(*result_cols)


def stage_extract_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage source files in ``out_dir`` as an extract, so that any extract job can check them.

    Row and batch numbering continues from the extract in ``data_dir``, if there is one.
    """
    tables = Tables(spark, data_dir)
    path = table_path(out_dir or new_folder_path(spark, "staged"), EXTRACT)
    existing_extract = (
        tables.extract if tables.has(EXTRACT) else empty_table(spark, EXTRACT)
    )
    return save(lines_as_extract(tables.read_raw(FILE_LINES), existing_extract), path)


def migrate_extract_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load source files into initially empty tables and reconcile the line counts."""
    store = create_store(spark, out_dir or new_folder_path(spark, "store"))
    result = load_lines(store, Tables(spark, data_dir).read_raw(FILE_LINES), load_id)
    return reconcile_file_lines(store, result.load_id)
