"""Compaction of tables fragmented across folders by repeated loads or streaming micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtlake.bronze import landing, seasons
from courtlake.gold.building import GOLD_TABLES
from courtlake.operators.counting import union_all
from courtlake.operators.merge import KEY_DATE_INDEX
from courtlake.quality.reconciliation import REPORTS
from courtlake.schemas import MANIFEST, RESPONSES, SNAPSHOTS, STORED_TABLES, Table
from courtlake.sources.store import TableStore
from courtlake.streaming import form, intake, monitors

_OTHER_JOB_TABLES = [
    value
    for module in (landing, seasons, form, intake, monitors)
    for value in vars(module).values()
    if isinstance(value, Table) and value not in (SNAPSHOTS, RESPONSES)
]

# Compactable tables by name. Snapshots are excluded because the manifest references their folders.
TABLES = {
    table.name: table
    for table in (
        *STORED_TABLES,
        *GOLD_TABLES,
        KEY_DATE_INDEX,
        MANIFEST,
        REPORTS,
        *_OTHER_JOB_TABLES,
    )
}


def compact(store: TableStore, tables: Sequence[Table]) -> DataFrame:
    """Compact tables in one step and return their folder and file counts before and after.

    Also returns control totals over each rewritten table's scalar columns, for comparison with
    the totals before compaction.
    """
    before = store.current()
    store.compact(tables)
    after = store.current()

    def compute_table_stats(table: Table) -> DataFrame:
        def build_sum_sql(template: str, *dtypes: str) -> str:
            columns = [name for name, dtype in table.types.items() if dtype in dtypes]
            return " + ".join(
                ["0L", *(f"nvl(sum({template.format(name)}), 0)" for name in columns)]
            )

        scalar_types = [dtype for dtype in table.types.values() if "<" not in dtype]
        return after.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{len(before.version(table))}L AS pieces_before",
            f"{len(after.version(table))}L AS pieces_after",
            f"{len(before.read(table).inputFiles())}L AS files_before",
            f"{len(after.read(table).inputFiles())}L AS files_after",
            "count(*) AS row_count",
            f"{build_sum_sql('int({} IS NULL)', *scalar_types)} AS null_cells",
            f"{build_sum_sql('{}', 'int')} AS int_sum",
            f"{build_sum_sql('octet_length({})', 'string')} AS text_bytes",
        )

    return union_all(map(compute_table_stats, tables))
