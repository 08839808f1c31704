"""Upserts into stored tables that rewrite only the affected date partitions."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.buckets import add_rows, read_rows_by_keys
from courtlake.operators.counting import union_all
from courtlake.operators.ranking import latest_per_key
from courtlake.operators.sieve import split_by_bloom_filter
from courtlake.operators.skew import is_large
from courtlake.schemas import Table
from courtlake.session import run_concurrently
from courtlake.sources.scratch import materialize
from courtlake.sources.store import Transaction, StoreSnapshot
from courtlake.sources.tables import cluster_for_write

# Maps each value of a table's leading key column (e.g. a game) to every date it has appeared on.
# A correction can move a row to another date; this identifies the old partition to rewrite.
KEY_DATE_INDEX = Table(
    "key_date",
    {"bucket": "int", "key_hash": "bigint", "table_name": "string", "day": "date"},
    hashed="key_hash",
)

# Takes a table, its potentially affected rows and the incoming rows, and returns the merged rows.
MergeFunction = Callable[[Table, DataFrame, DataFrame], DataFrame]


def collect_distinct_dates(column: str, *dfs: DataFrame) -> list[date]:
    """Collect a column's sorted distinct dates; the result size is bounded by the date range."""
    days = union_all(df.select(column) for df in dfs).distinct().collect()
    if any(day is None for (day,) in days):
        raise ValueError(f"{column} must not be null")
    return sorted(day for (day,) in days)


def split_affected_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``stored`` into rows that ``incoming`` may replace and rows that can skip the shuffle.

    Splits on the leading key column, such as the game. A small table counts as entirely affected.
    """
    if not is_large(stored):
        return stored, stored.limit(0)
    return split_by_bloom_filter(stored, incoming.select(keys[0]))


def merge_rows(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Return ``stored`` with ``incoming`` upserted by key, replacing matched rows in full.

    Duplicate incoming keys resolve to the latest row by ``order``. No rows are deleted.
    """
    affected, unaffected = split_affected_rows(stored, incoming, keys)
    return _replace_by_key(affected, incoming, keys, order).unionByName(unaffected)


def _replace_by_key(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    deduplicated = latest_per_key(incoming, keys, order) if order else incoming
    incoming_keys = incoming.select(*keys)
    # Force a sort-merge join on large tables: keys compress so well that Spark may broadcast millions.
    unmatched = stored.join(
        incoming_keys.hint("merge") if is_large(stored) else incoming_keys,
        list(keys),
        "left_anti",
    )
    return unmatched.unionByName(deduplicated.select(stored.columns))


def upsert(draft: Transaction, table: Table, incoming: DataFrame) -> None:
    """Upsert rows with unique keys into a table, evaluating ``incoming`` only once."""
    if draft.holds(table):
        incoming = materialize(incoming.select(table.columns))
    upsert_latest(draft, table, incoming)


def upsert_latest(
    draft: Transaction, table: Table, staged: DataFrame, order: Sequence[str] = ()
) -> None:
    """Upsert each key's latest row by ``order``. ``staged`` is read multiple times."""
    upsert_all(draft, {table: staged}, order)


def upsert_all(
    draft: Transaction, staged: Mapping[Table, DataFrame], order: Sequence[str]
) -> None:
    """Like ``upsert_latest``, but for several tables concurrently with a single index lookup."""
    _rewrite_affected_rows(
        draft,
        staged,
        lambda table, stored, incoming: _replace_by_key(
            stored, incoming, table.key, order
        ),
    )


def upsert_if_newer(
    draft: Transaction, table: Table, staged: DataFrame, order: Sequence[str]
) -> None:
    """Like ``upsert_latest``, but keep the stored row if it is newer by ``order``."""

    def keep_latest(table: Table, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return latest_per_key(
            stored.unionByName(incoming.select(table.columns)), table.key, order
        )

    _rewrite_affected_rows(draft, {table: staged}, keep_latest)


def read_date_partitions_for_keys(
    snapshot: StoreSnapshot, table: Table, keys: DataFrame
) -> DataFrame:
    """Read a merged table's date partitions that have ever held any of the leading ``keys``."""
    if not (snapshot.holds(table) and _is_index_current(snapshot, table)):
        return snapshot.read(table)
    index_entries = read_rows_by_keys(
        snapshot, KEY_DATE_INDEX, keys.selectExpr(_key_hash_sql(table))
    )
    days = collect_distinct_dates(
        "day", index_entries.filter(F.col("table_name") == table.name)
    )
    return snapshot.read_days(table, days)


def replace_groups(
    draft: Transaction, table: Table, groups: DataFrame, incoming: DataFrame
) -> None:
    """Overwrite ``groups`` with ``incoming``; a group with no incoming rows is deleted.

    ``groups`` must include the table's date partition column.
    """
    days = collect_distinct_dates(table.day, groups)
    unaffected = draft.read_days(table, days).join(groups, groups.columns, "left_anti")
    draft.replace_days(
        table, days, unaffected.unionByName(incoming.select(table.columns))
    )


def _rewrite_affected_rows(
    draft: Transaction, incoming: Mapping[Table, DataFrame], merge_fn: MergeFunction
) -> None:
    """Replace the stored rows that ``incoming`` may affect with the result of ``merge_fn``."""
    indexed_tables = {
        t: df for t, df in incoming.items() if t.day and t.day not in t.key
    }

    def apply_merge(table: Table, stored: DataFrame) -> DataFrame:
        affected, unaffected = split_affected_rows(stored, incoming[table], table.key)
        return cluster_for_write(
            table, merge_fn(table, affected, incoming[table])
        ).unionByName(unaffected)

    def rewrite(table: Table, days: list[date] | None = None) -> None:
        if table.day is None or not draft.holds(table):
            draft.replace(table, apply_merge(table, draft.read(table)))
        else:
            days = (
                collect_distinct_dates(table.day, incoming[table])
                if days is None
                else days
            )
            merged = apply_merge(table, draft.read_days(table, days))
            draft.replace_days(table, days, merged, cluster=False)

    jobs = [
        partial(rewrite, table) for table in incoming if table not in indexed_tables
    ]
    if indexed_tables:
        jobs.append(partial(_rewrite_with_key_index, draft, indexed_tables, rewrite))
    run_concurrently(draft.spark, jobs)


def _rewrite_with_key_index(
    draft: Transaction,
    incoming: Mapping[Table, DataFrame],
    rewrite: Callable[[Table, list[date]], None],
) -> None:
    """Rewrite the incoming keys' new and previous date partitions and update ``KEY_DATE_INDEX``.

    A table is fully scanned only if something other than a merge has changed it since it was last
    indexed: adoption, migration or compaction.
    """

    def build_index_entries(table: Table, df: DataFrame) -> DataFrame:
        table_name_sql = f"'{table.name}' AS table_name"
        return df.selectExpr(
            _key_hash_sql(table), table_name_sql, f"{table.day} AS day"
        )

    incoming_entries = union_all(
        build_index_entries(*item) for item in incoming.items()
    )
    backfill_entries = [
        build_index_entries(t, draft.read(t))
        for t in incoming
        if not _is_index_current(draft, t)
    ]
    key_hashes = incoming_entries.select("key_hash")
    previous_entries = [read_rows_by_keys(draft, KEY_DATE_INDEX, key_hashes)]
    # Dates with incoming rows are rewritten anyway. Safe to broadcast: one row per table and date.
    incoming_dates = F.broadcast(
        incoming_entries.select("table_name", "day").distinct()
    )
    candidate_entries = [
        df.join(incoming_dates, incoming_dates.columns, "left_anti")
        for df in backfill_entries
    ]
    previous_entries += [
        df.join(key_hashes, "key_hash", "left_semi") for df in candidate_entries
    ]

    def rewrite_all() -> None:
        days_by_table = {}
        if any(map(draft.holds, incoming)):
            entries_by_table = union_all([incoming_entries, *previous_entries]).groupBy(
                "table_name"
            )
            non_null_day = F.coalesce(
                "day", F.raise_error("a merged row must have a date")
            )
            days_by_table = dict(
                entries_by_table.agg(F.collect_set(non_null_day)).collect()
            )
        run_concurrently(
            draft.spark,
            [partial(rewrite, t, days_by_table.get(t.name, [])) for t in incoming],
        )

    new_entries = union_all([incoming_entries, *backfill_entries]).distinct()
    run_concurrently(
        draft.spark,
        [rewrite_all, partial(add_rows, draft, KEY_DATE_INDEX, new_entries)],
    )
    draft.notes.update(
        {f"listed:{table.name}": draft.version(table) for table in incoming}
    )


def _is_index_current(snapshot: StoreSnapshot, table: Table) -> bool:
    return snapshot.notes.get(f"listed:{table.name}", {}) == snapshot.version(table)


def _key_hash_sql(table: Table) -> str:
    return f"xxhash64(CAST({table.key[0]} AS {table.types[table.key[0]]})) AS key_hash"
