"""Quality checks on a labelled dataset, computed in one aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise import schemas

NON_NEGATIVE = ("open1", "high1", "low1", "close1", "atr1", "spread_points")


class DatasetQualityError(RuntimeError):
    """Raised in strict mode when any error check finds rows."""


def dataset_qc(dataset: DataFrame, strict: bool = False) -> DataFrame:
    """One row per (check, column) with n > 0, plus the two info rows that are always present.

    All counts come from a single aggregate; the per-check rows are produced by ``stack`` on that one row.
    In strict mode the job fails when any error row exists.
    """
    cols = [c for c in schemas.DATASET_COLUMNS if c in dataset.columns]
    required = [c for c in cols if c not in schemas.DATASET_OPTIONAL_COLUMNS]
    checks: list[tuple[str, str, str, object]] = []  # (check, column, severity, count expression)
    n = F.count(F.lit(1))
    checks.append(("empty", "", "error", F.when(n == 0, F.lit(1)).otherwise(F.lit(0))))
    for c in required:
        checks.append(("null", c, "error", F.count_if(F.col(c).isNull())))
    for c in NON_NEGATIVE:
        if c in dataset.columns:
            checks.append(("negative", c, "error", F.count_if(F.col(c) < 0)))
    h, lo, o, cl = F.col("high1"), F.col("low1"), F.col("open1"), F.col("close1")
    checks.append(("high_below", "", "error", F.count_if((h < lo) | (h < o) | (h < cl))))
    checks.append(("low_above", "", "error", F.count_if((lo > o) | (lo > cl))))
    checks.append(("bad_version", "", "error", F.count_if(F.col("schema_version") != 1)))
    checks.append(("duplicate_id", "", "error", n - F.count_distinct("signal_id")))
    checks.append(("fill_without_entry", "", "info",
                   F.count_if(F.col("y_has_fill") & F.col("fill_entry_price").isNull())))
    checks.append(("positives", "", "info", F.count_if(F.col("y_has_fill"))))
    aggs = [e.cast("long").alias(f"c{i}") for i, (_, _, _, e) in enumerate(checks)]
    counts = dataset.agg(*aggs)
    stack_args = ", ".join(f"'{chk}', '{col}', '{sev}', c{i}" for i, (chk, col, sev, _) in enumerate(checks))
    rows = counts.selectExpr(f"stack({len(checks)}, {stack_args}) as (check, column, severity, n)")
    out = rows.where((F.col("n") > 0) | (F.col("severity") == "info")).select(
        "check", "column", F.col("n").cast("long").alias("n"), "severity")
    if strict:
        errors = out.where(F.col("severity") == "error").collect()
        if errors:
            detail = ", ".join(f"{r['check']}[{r['column']}]={r['n']}" for r in errors)
            raise DatasetQualityError(f"dataset failed quality checks: {detail}")
    return out
