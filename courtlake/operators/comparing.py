"""Row-level diffs between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.operators.counting import union_all
from courtlake.operators.sieve import split_by_bloom_filter
from courtlake.sources.scratch import stage_as_parquet

# Absolute tolerance for comparing doubles.
TOLERANCE = 1e-9

# SQL predicate for the rows counted by each diff metric.
DIFF_CONDITIONS = {
    "row_count": "new IS NOT NULL",
    "added": "old IS NULL",
    "removed": "new IS NULL",
    "changed": "size(changed_columns) > 0",
}

# True if the totals are finite and differ by more than the tolerance and float rounding allow.
_TOTALS_DIFFER_SQL = """old.total + new.total < float('inf')
    AND abs(old.total - new.total) > 1e-6 * (1 + old.total + new.total)"""


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two versions into ``old`` and ``new`` structs, null where a key is absent.

    ``changed_columns`` lists a matched row's differing columns, sorted. Comparison is null-safe.
    """

    def column_diff_sql(name: str, dtype: str) -> str:
        is_close = (
            f"abs(old.{name} - new.{name}) <= {TOLERANCE}"
            if dtype == "double"
            else "false"
        )
        return f"if(old.{name} <=> new.{name} OR {is_close}, NULL, '{name}')"

    diffs_sql = ", ".join(
        column_diff_sql(*column)
        for column in sorted(old.dtypes)
        if column[0] not in keys
    )
    changed_sql = (
        f"if(old IS NULL OR new IS NULL, array(), array_compact(array({diffs_sql})))"
    )
    values_sql = (
        f"struct({', '.join(name for name in old.columns if name not in keys)})"
    )

    def row_struct_sql(side: str) -> str:
        fields = ", ".join(
            name if name in keys else f"{side}.{name}" for name in old.columns
        )
        return f"if({side} IS NULL, NULL, struct({fields})) AS {side}"

    return (
        old.selectExpr(*keys, f"{values_sql} AS old")
        .join(new.selectExpr(*keys, f"{values_sql} AS new"), list(keys), "full")
        .selectExpr(
            *keys,
            row_struct_sql("old"),
            row_struct_sql("new"),
            f"{changed_sql} AS changed_columns",
        )
    )


def count_differences(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    cluster_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Return partial ``DIFF_CONDITIONS`` counts to sum by ``group_cols``, a subset of ``keys``.

    For large scans, pass the ``cluster_cols`` that adjacent rows share. Unchanged groups are then
    skipped, and other rows are shuffled as a checksum and a numeric total. Full rows are only
    shuffled when the checksums differ and the totals are inconclusive.
    """

    def count_matches(
        df: DataFrame, conditions: dict[str, str], *extra_cols: Column
    ) -> DataFrame:
        counts = [
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in conditions.items()
        ]
        return df.groupBy(*group_cols, *extra_cols).agg(*counts)

    if not cluster_cols:
        return count_matches(diff_by_key(old, new, keys), DIFF_CONDITIONS)

    old, new, unchanged = _split_unchanged_groups(old, new, cluster_cols)
    abs_values = [
        f"nvl(abs(double({n})), 0)"
        for n, dtype in old.dtypes
        if dtype in ("int", "double")
    ]
    total = F.expr(f"float({' + '.join(['0', *abs_values])}) AS total")
    fingerprints = [df.select(*keys, _checksum(df.columns), total) for df in (old, new)]
    is_ambiguous = F.expr(
        f"old.checksum <> new.checksum AND NOT ({_TOTALS_DIFFER_SQL})"
    )
    ambiguous_key = F.when(is_ambiguous, F.struct(*keys)).alias("doubt")
    initial_counts = count_matches(
        diff_by_key(*fingerprints, keys),
        DIFF_CONDITIONS | {"changed": _TOTALS_DIFFER_SQL},
        ambiguous_key,
    )
    initial_counts = stage_as_parquet(initial_counts, "differences")
    recheck_keys = initial_counts.filter("doubt IS NOT NULL").select("doubt.*")
    full_rows = [
        split_by_bloom_filter(df, recheck_keys)[0].join(
            recheck_keys, list(keys), "left_semi"
        )
        for df in (old, new)
    ]
    recheck_counts = count_matches(
        diff_by_key(*full_rows, keys), {"changed": DIFF_CONDITIONS["changed"]}
    )
    return union_all(
        [
            initial_counts.drop("doubt"),
            recheck_counts,
            count_matches(unchanged, {"row_count": "true"}),
        ]
    )


def _checksum(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, since ``xxhash64`` skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns)).alias("checksum")


def _split_unchanged_groups(
    old: DataFrame, new: DataFrame, cluster_cols: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the old rows to compare, the new rows to compare, and the rows known to be unchanged.

    A group is unchanged if its row count and 64-bit checksum match. Only these aggregates are
    shuffled, so a group's rows should be co-located. Both inputs must be scans without duplicates.
    """
    checksum = _checksum(old.columns)
    old, new = (df.withColumn("_group", F.xxhash64(*cluster_cols)) for df in (old, new))
    changed_groups = stage_as_parquet(
        old.select("_group", checksum, F.lit(-1).alias("growth"))
        .union(new.select("_group", checksum, F.lit(1)))
        .groupBy("_group")
        .agg(F.expr("bit_xor(checksum) <> 0 OR sum(growth) <> 0 AS differs"))
        .filter("differs")
        .select("_group"),
        "differing-groups",
    )
    old, _ = split_by_bloom_filter(old, changed_groups)
    new, unchanged = split_by_bloom_filter(new, changed_groups)
    return old.drop("_group"), new.drop("_group"), unchanged.drop("_group")
