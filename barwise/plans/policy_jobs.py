"""Jobs for time splits, buckets, policies and the score gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.quantiles import approx_quantiles
from barwise.operators import buckets as bk
from barwise.operators import gate
from barwise.operators import splits
from barwise.operators.signals import REGIME_COLUMNS, session_tag
from barwise.operators.signals import regime_tag as regime_rule
from barwise.plans import dataset_jobs
from barwise.plans.common import merged_signals, write_and_read
from barwise.plans.dataset_jobs import labelled_dataset
from barwise.session import use_utc
from barwise.sources import tables

FROZEN_TRAIN_ROWS = 32
TRAIN_FRACTION = 0.7

# Reference SQL (DuckDB dialect) for the jobs below, at their default parameters.
def split_cte(source: str, frac: float | None = TRAIN_FRACTION, train_rows: int | None = None) -> str:
    """``splitted``: rows of ``source`` with row_idx, train_rows and split in (ts_gmt, signal_id) order."""
    k = f"CAST(floor(n * {float(frac)!r}) AS BIGINT)" if train_rows is None else str(int(train_rows))
    return f"""numbered AS (SELECT d.*, row_number() OVER (ORDER BY ts_gmt, signal_id) AS row_idx,
                      count(*) OVER () AS n FROM {source} d),
splitted AS (SELECT *, CASE WHEN row_idx <= greatest(1, least({k}, n - 1)) THEN 'train' ELSE 'validation' END AS split,
                    greatest(1, least({k}, n - 1)) AS train_rows FROM numbered)"""


REGIME_SQL_EXPR = """CASE WHEN ema_fast_1 > ema_slow_1 AND macd_main1 > macd_sig1 AND bias_long THEN 'trend_long'
     WHEN ema_fast_1 < ema_slow_1 AND macd_main1 < macd_sig1 AND bias_short THEN 'trend_short' ELSE 'chop' END"""

EDGES_CTE = """raw_edges AS (
  SELECT quantile_cont(atr1, 0.25) AS e1, quantile_cont(atr1, 0.5) AS e2, quantile_cont(atr1, 0.75) AS e3
  FROM splitted WHERE split = 'train' AND atr1 IS NOT NULL),
edges AS (SELECT e1, CASE WHEN e2 > e1 THEN e2 ELSE e1 + 1e-12 END AS e2, e3 FROM raw_edges),
edges_final AS (SELECT e1, e2, CASE WHEN e3 > e2 THEN e3 ELSE e2 + 1e-12 END AS e3 FROM edges)"""

BUCKETED_CTE = f"""bucketed AS (
  SELECT s.*, q.atr_quartile, {REGIME_SQL_EXPR} AS regime_rule_v1,
         q.atr_quartile || '|' || ({REGIME_SQL_EXPR}) AS bucket_id
  FROM splitted s CROSS JOIN edges_final x
  CROSS JOIN LATERAL (SELECT CASE WHEN s.atr1 IS NULL THEN 'nan' WHEN s.atr1 <= x.e1 THEN 'q1_low'
                                  WHEN s.atr1 <= x.e2 THEN 'q2' WHEN s.atr1 <= x.e3 THEN 'q3'
                                  ELSE 'q4_high' END AS atr_quartile) q)"""

_DS = dataset_jobs.DATASET_CTE
SPLIT_BY_INDEX_SQL = f"""WITH {_DS}, {split_cte("dataset", train_rows=FROZEN_TRAIN_ROWS)}
SELECT signal_id, row_idx, split FROM splitted"""
SPLIT_BY_FRACTION_SQL = f"WITH {_DS}, {split_cte('dataset')} SELECT signal_id, split, train_rows FROM splitted"
PURGE_SPLIT_SQL = f"""WITH {_DS}, {split_cte('dataset')}
SELECT count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'validation') AS val_rows_before,
       count(*) FILTER (WHERE split = 'validation') AS val_rows_after,
       max(ts_gmt) FILTER (WHERE split = 'train') AS last_train_ts,
       min(ts_gmt) FILTER (WHERE split = 'validation') AS first_kept_ts FROM splitted"""
REGIME_COUNTS_SQL = f"""WITH {_DS}, {split_cte('dataset_all')},
per AS (SELECT split, {REGIME_SQL_EXPR} AS regime, count(*) AS n FROM splitted GROUP BY ALL)
SELECT * FROM per UNION ALL SELECT 'all', regime, sum(n)::BIGINT FROM per GROUP BY regime"""
SESSION_CTE = """tagged AS (
  SELECT *, CASE WHEN h IS NULL THEN 'off' WHEN h < 7 THEN 'asia' WHEN h < 12 THEN 'london' WHEN h < 21 THEN 'ny'
                 ELSE 'off' END AS session_hour_v1
  FROM (SELECT *, floor((((bar_time % 86400) + 86400) % 86400) / 3600) AS h FROM dataset))"""
SESSION_STATS_SQL = f"""WITH {_DS}, {SESSION_CTE}
SELECT session_hour_v1, count(*) AS n, round_even(avg(CAST(y_has_fill AS DOUBLE)), 4) AS fill_rate FROM tagged GROUP BY 1"""
SESSION_TAGS_SQL = f"WITH {_DS}, {SESSION_CTE} SELECT signal_id, session_hour_v1 FROM tagged"
ATR_EDGES_SQL = f"WITH {_DS}, {split_cte('dataset')}, {EDGES_CTE} SELECT e1 AS edge_1, e2 AS edge_2, e3 AS edge_3 FROM edges_final"
BUCKET_ASSIGNMENT_SQL = f"""WITH {_DS}, {split_cte('dataset')}, {EDGES_CTE}, {BUCKETED_CTE}
SELECT signal_id, atr_quartile, regime_rule_v1, bucket_id FROM bucketed"""
BUCKET_STATS_SQL = f"""WITH {_DS}, {split_cte('dataset')}, {EDGES_CTE}, {BUCKETED_CTE}
SELECT split, bucket_id, count(*) AS n, avg(CAST(y_has_fill AS DOUBLE)) AS fill_rate,
       avg(y_proxy_1bar_close_ge_plus_1r) AS proxy_plus_1r_rate FROM bucketed GROUP BY ALL"""
BUCKET_FREQUENCIES_SQL = f"""WITH {_DS}, {split_cte('dataset')}, {EDGES_CTE}, {BUCKETED_CTE},
dims AS (SELECT split, 'bucket_id' AS dimension, bucket_id AS value FROM bucketed
         UNION ALL SELECT split, 'atr_quartile', atr_quartile FROM bucketed
         UNION ALL SELECT split, 'regime_rule_v1', regime_rule_v1 FROM bucketed),
totals AS (SELECT split, count(*) AS total FROM bucketed GROUP BY split)
SELECT split, dimension, value, count(*) AS n, round_even(100.0 * count(*) / any_value(total), 2) AS pct
FROM dims JOIN totals USING (split) GROUP BY split, dimension, value"""
_SUGGEST = """CASE WHEN n < 5 OR fill_rate IS NULL THEN 0.65 WHEN fill_rate >= 0.78 THEN 0.60
     WHEN fill_rate >= 0.72 THEN 0.63 WHEN fill_rate >= 0.68 THEN 0.65 WHEN fill_rate >= 0.62 THEN 0.68
     ELSE 0.72 END AS threshold,
CASE WHEN fill_rate < 0.62 THEN 0.85 ELSE 1.0 END AS risk_multiplier"""
SUGGEST_POLICIES_SQL = f"""WITH {_DS}, {split_cte('dataset')}, {EDGES_CTE}, {BUCKETED_CTE},
stats AS (SELECT bucket_id, count(*) AS n, avg(CAST(y_has_fill AS DOUBLE)) AS fill_rate FROM bucketed
          WHERE split = 'train' GROUP BY bucket_id)
SELECT bucket_id, n, fill_rate, {_SUGGEST} FROM stats"""
POLICY_SUMMARY_SQL = """SELECT policy_version,
       list_sort(list_distinct(list(threshold) FILTER (WHERE threshold IS NOT NULL))) AS thresholds,
       count(*) AS n_buckets,
       count(*) FILTER (WHERE threshold <> default_threshold
                        OR (risk_multiplier IS NOT NULL AND risk_multiplier <> 1.0)) AS n_non_default
FROM bucket_policy GROUP BY policy_version"""


def resolve_policy_cte(source: str, version: str) -> str:
    """``resolved``: rows of ``source`` with bucket_id, quartile, regime, threshold and multiplier."""
    return f"""header AS (SELECT any_value(mode) AS mode, any_value(atr_edges) AS edges,
                         any_value(default_threshold) AS dflt FROM bucket_policy WHERE policy_version = '{version}'),
lookup AS (SELECT bucket_id, threshold, risk_multiplier FROM bucket_policy WHERE policy_version = '{version}'),
tagged AS (
  SELECT s.*, h.mode,
         CASE WHEN s.atr1 IS NULL THEN 'nan' WHEN h.edges IS NULL OR len(h.edges) < 3 THEN NULL
              WHEN s.atr1 <= h.edges[1] THEN 'q1_low' WHEN s.atr1 <= h.edges[2] THEN 'q2'
              WHEN s.atr1 <= h.edges[3] THEN 'q3' ELSE 'q4_high' END AS atr_quartile,
         {REGIME_SQL_EXPR} AS regime_rule_v1, h.dflt
  FROM {source} s CROSS JOIN header h),
keyed AS (SELECT *, CASE WHEN mode = 'combined' THEN concat_ws('|', atr_quartile, regime_rule_v1)
                         WHEN mode = 'atr' THEN atr_quartile WHEN mode = 'regime' THEN regime_rule_v1 END AS bucket_id
          FROM tagged),
resolved AS (SELECT k.*, coalesce(l.threshold, k.dflt, 0.65) AS threshold, coalesce(l.risk_multiplier, 1.0) AS risk_multiplier
             FROM keyed k LEFT JOIN lookup l USING (bucket_id))"""


_TRADEABLE = "tradeable AS (SELECT * FROM merged_signals WHERE would_trade)"
RESOLVE_POLICY_SQL = f"""WITH {dataset_jobs.MERGED_SIGNALS_CTE}, {_TRADEABLE}, {resolve_policy_cte('tradeable', 'adaptive_a')}
SELECT signal_id, bucket_id, atr_quartile, regime_rule_v1, threshold, risk_multiplier FROM resolved"""


def latest_score_cte(model_id: str) -> str:
    return f"""scores AS (SELECT signal_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id, signal_id ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
  FROM score_log WHERE model_id = '{model_id}') WHERE rn = 1)"""


SCORE_GATE_SQL = f"""WITH {dataset_jobs.MERGED_SIGNALS_CTE}, {latest_score_cte('rf_2026w11')}
SELECT signal_id, score, 0.65 AS thr_eff, coalesce(score >= 0.65, false) AS allow, true AS proceed,
       CASE WHEN score IS NULL THEN 'filter_error' ELSE 'shadow' END AS reason, 1.0 AS risk_multiplier
FROM merged_signals JOIN scores USING (signal_id) WHERE would_trade"""

GATE_DECISIONS_SQL = f"""WITH {dataset_jobs.MERGED_SIGNALS_CTE}, {latest_score_cte('rf_2026w11')},
scored AS (SELECT * FROM merged_signals JOIN scores USING (signal_id) WHERE would_trade),
{resolve_policy_cte('scored', 'adaptive_a')},
g AS (SELECT *, CASE WHEN threshold > 0 AND threshold <= 1 THEN threshold ELSE 0.65 END AS thr_eff FROM resolved),
d AS (SELECT *, coalesce(score >= thr_eff, false) AS allow FROM g)
SELECT signal_id, bucket_id, score, thr_eff, allow, score IS NOT NULL AND allow AS proceed,
       CASE WHEN score IS NULL THEN 'filter_error' WHEN allow THEN 'ok' ELSE 'filter_block' END AS reason,
       CASE WHEN score IS NOT NULL AND allow AND risk_multiplier > 0 THEN risk_multiplier ELSE 1.0 END AS risk_multiplier
FROM d"""


def _filter_decisions_sql(version: str) -> str:
    """The filter-mode decision on every scored tradeable signal under one policy version."""
    return f"""(WITH {resolve_policy_cte('scored', version)}
  SELECT model_id, signal_id, bucket_id, coalesce(score >= CASE WHEN threshold > 0 AND threshold <= 1 THEN threshold ELSE 0.65 END, false) AS allowed,
         CASE WHEN risk_multiplier > 0 THEN risk_multiplier ELSE 1.0 END AS multiplier FROM resolved)"""


POLICY_CHANGE_IMPACT_SQL = f"""WITH {dataset_jobs.MERGED_SIGNALS_CTE},
scores AS (SELECT model_id, signal_id, score FROM score_log
           QUALIFY row_number() OVER (PARTITION BY model_id, signal_id ORDER BY scored_at DESC, score DESC NULLS LAST) = 1),
scored AS (SELECT * FROM merged_signals JOIN scores USING (signal_id) WHERE would_trade)
SELECT model_id, o.bucket_id AS old_bucket, n.bucket_id AS new_bucket, count(*) AS n, count(*) FILTER (o.allowed) AS allowed_old,
       count(*) FILTER (n.allowed) AS allowed_new, count(*) FILTER (n.allowed AND NOT o.allowed) AS newly_allowed,
       count(*) FILTER (o.allowed AND NOT n.allowed) AS newly_blocked, avg(o.multiplier) FILTER (o.allowed AND n.allowed) AS mean_multiplier_old,
       avg(n.multiplier) FILTER (o.allowed AND n.allowed) AS mean_multiplier_new
FROM {_filter_decisions_sql('adaptive_a')} o JOIN {_filter_decisions_sql('adaptive_b')} n USING (model_id, signal_id) GROUP BY ALL"""


def split_by_index(spark: SparkSession, root: str, train_rows: int = FROZEN_TRAIN_ROWS) -> DataFrame:
    """Time-ordered split of the labelled dataset at a frozen row count."""
    return splits.split_by_index(labelled_dataset(spark, root), train_rows).select("signal_id", "row_idx", "split")


def fraction_split(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION, all_rows: bool = False) -> DataFrame:
    """The labelled dataset with ``row_idx``, ``split`` and ``train_rows`` at a fraction of its rows."""
    return splits.split_by_fraction(labelled_dataset(spark, root, all_rows=all_rows), frac)


def split_by_fraction(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION) -> DataFrame:
    return fraction_split(spark, root, frac).select("signal_id", "split", "train_rows")


def purged_split(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION, hours: float = 0) -> tuple[DataFrame, DataFrame]:
    """The purged dataset (with its split column) and the purge summary."""
    # The purge joins the last train time back to every row and summarises the same rows: the split
    # dataset is stored once and both read it.
    return splits.purge(write_and_read(fraction_split(spark, root, frac), "split-dataset"), hours)


def purge_split(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION, hours: float = 0) -> DataFrame:
    """Purge summary; the purged dataset with its split is written beside it."""
    kept, summary = purged_split(spark, root, frac, hours)
    write_and_read(kept, "purged-dataset")
    return summary


def regime_counts(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION) -> DataFrame:
    """Rows per rule regime, per split and overall ('all'), over the dataset with all signals."""
    df = fraction_split(spark, root, frac, all_rows=True)
    # One aggregation over grouping sets (regime, split) and (regime): grouping_id 0 and 1.
    counts = (df.select(regime_rule(df).alias("regime"), "split").rollup("regime", "split")
              .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))
              .where(F.col("_g") <= 1))
    return counts.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"), "regime",
                         F.col("n").cast("long").alias("n"))


def session_stats(spark: SparkSession, root: str, offset_hours: int = 0) -> DataFrame:
    """Rows and fill rate per trading session of the bar hour (broker time, shifted by ``offset_hours``)."""
    df = labelled_dataset(spark, root)
    return (df.groupBy(session_tag(F.col("bar_time"), offset_hours).alias("session_hour_v1"))
            .agg(F.count(F.lit(1)).cast("long").alias("n"),
                 F.bround(F.avg(F.col("y_has_fill").cast("double")), 4).alias("fill_rate")))


def session_tags(spark: SparkSession, root: str, offset_hours: int = 0) -> DataFrame:
    """The trading session of each dataset row; the dataset with its session is written for use as a feature."""
    tagged = labelled_dataset(spark, root).withColumn("session_hour_v1", session_tag(F.col("bar_time"), offset_hours))
    return write_and_read(tagged, "session-dataset").select("signal_id", "session_hour_v1")


def atr_edges(spark: SparkSession, root: str, frac: float = TRAIN_FRACTION) -> DataFrame:
    """The three ATR quartile edges fitted on train rows only."""
    train = fraction_split(spark, root, frac).where(F.col("split") == "train")
    e = bk.fit_atr_edges(train)
    return spark.createDataFrame([tuple(e)], "edge_1 double, edge_2 double, edge_3 double")


def atr_edges_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate ATR quartile edges per timeframe over all stored signals (rank error 1/accuracy)."""
    s = merged_signals(spark, root, columns=["signal_id", "tf", "bar_time", "atr1"]).where((F.col("bar_time") != 0) & F.col("atr1").isNotNull())
    q = approx_quantiles(s, "atr1", [0.25, 0.5, 0.75], groups=["tf"], accuracy=accuracy)
    return q.select("tf", F.col("n").cast("long").alias("n"), F.col("q0").alias("edge_1"),
                    F.col("q1").alias("edge_2"), F.col("q2").alias("edge_3"))


def _bucketed_purged(spark: SparkSession, root: str, mode: str, frac: float, hours: float):
    kept, _ = purged_split(spark, root, frac, hours)
    kept = write_and_read(kept, "purged-dataset")
    edges = bk.fit_atr_edges(kept.where(F.col("split") == "train"))
    return bk.assign_buckets(kept, edges, mode), edges


def bucket_assignment(spark: SparkSession, root: str, mode: str = "combined", edges: list[float] | None = None,
                      frac: float = TRAIN_FRACTION) -> DataFrame:
    """ATR quartile, rule regime and bucket id of each dataset row (edges fitted on train rows by default)."""
    bk.check_mode(mode)
    if edges is None:
        split = write_and_read(fraction_split(spark, root, frac), "split-dataset")
        edges = bk.fit_atr_edges(split.where(F.col("split") == "train"))
        df = split
    else:
        df = labelled_dataset(spark, root)
    return bk.assign_buckets(df, edges, mode).select("signal_id", "atr_quartile", "regime_rule_v1", "bucket_id")


def bucket_frequencies(spark: SparkSession, root: str, mode: str = "combined", frac: float = TRAIN_FRACTION,
                       hours: float = 0) -> DataFrame:
    bucketed, _ = _bucketed_purged(spark, root, mode, frac, hours)
    return bk.bucket_frequencies(bucketed, mode)


def bucket_stats(spark: SparkSession, root: str, mode: str = "combined", frac: float = TRAIN_FRACTION,
                 hours: float = 0) -> DataFrame:
    bucketed, _ = _bucketed_purged(spark, root, mode, frac, hours)
    return bk.bucket_stats(bucketed)


def suggest_policies(spark: SparkSession, root: str, default: float = bk.DEFAULT_THRESHOLD,
                     mode: str = "combined") -> DataFrame:
    bucketed, _ = _bucketed_purged(spark, root, mode, TRAIN_FRACTION, 0)
    stats = bk.bucket_stats(bucketed).where(F.col("split") == "train")
    return bk.suggest_policies(stats, default)


def derive_adaptive_policy(spark: SparkSession, root: str, mode: str = "combined", policy_version: str = "adaptive_v1",
                           default: float = bk.DEFAULT_THRESHOLD, frac: float = TRAIN_FRACTION,
                           hours: float = 0) -> DataFrame:
    """Fit edges on train rows, bucket all rows, measure train fill rates and write the policy table.

    Bucket frequencies and statistics are written beside the policy as reports.
    """
    bucketed, edges = _bucketed_purged(spark, root, mode, frac, hours)
    bucketed = write_and_read(bucketed, "bucketed-dataset")
    stats = bk.bucket_stats(bucketed)
    write_and_read(stats, "bucket-stats")
    write_and_read(bk.bucket_frequencies(bucketed, mode), "bucket-frequencies")
    suggested = bk.suggest_policies(stats.where(F.col("split") == "train"), default)
    policy = suggested.select(
        F.lit(policy_version).alias("policy_version"), F.lit(mode).alias("mode"), "bucket_id",
        F.array(*[F.lit(float(e)) for e in edges]).alias("atr_edges"),
        F.lit(float(default)).alias("default_threshold"),
        F.col("n").cast("long").alias("n_train"), "fill_rate", "threshold", "risk_multiplier")
    return write_and_read(policy, "policy")


def policy_summary(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return bk.policy_summary(tables.read_table(spark, root, "bucket_policy"))


def tradeable_signals(spark: SparkSession, root: str) -> DataFrame:
    """Tradeable signals with what buckets, policies and the gate read of them."""
    return merged_signals(spark, root, columns=["signal_id", "would_trade", "atr1", *REGIME_COLUMNS]).where(F.col("would_trade"))


def resolve_policy(spark: SparkSession, root: str, policy_version: str = "adaptive_a") -> DataFrame:
    policy = tables.read_table(spark, root, "bucket_policy")
    out = bk.resolve_policy(tradeable_signals(spark, root), policy, policy_version)
    return out.select("signal_id", "bucket_id", "atr_quartile", "regime_rule_v1", "threshold", "risk_multiplier")


def scored_tradeable(spark: SparkSession, root: str, model_id: str) -> DataFrame:
    """Tradeable signals with the latest logged score of one model (inner join: scored signals only)."""
    scores = gate.latest_scores(tables.read_table(spark, root, "score_log"), model_id)
    return tradeable_signals(spark, root).join(scores.select("signal_id", "score"), "signal_id")


def score_gate(spark: SparkSession, root: str, model_id: str = "rf_2026w11", mode: str = "shadow",
               threshold: float = 0.65) -> DataFrame:
    df = gate.score_gate(scored_tradeable(spark, root, model_id), mode=mode, threshold=threshold)
    return df.select("signal_id", "score", "thr_eff", "allow", "proceed", "reason", "risk_multiplier")


def gate_decisions(spark: SparkSession, root: str, model_id: str = "rf_2026w11", policy_version: str = "adaptive_a",
                   mode: str = "filter", threshold: float = 0.65) -> DataFrame:
    """Replay the gate with each signal's bucket policy: threshold and multiplier from the policy."""
    policy = tables.read_table(spark, root, "bucket_policy")
    resolved = bk.resolve_policy(scored_tradeable(spark, root, model_id), policy, policy_version)
    df = gate.score_gate(resolved.withColumnRenamed("risk_multiplier", "_policy_rm"), mode=mode, threshold=threshold,
                         row_threshold=F.col("threshold"), row_multiplier=F.col("_policy_rm"))
    return df.select("signal_id", "bucket_id", "score", "thr_eff", "allow", "proceed", "reason", "risk_multiplier")


def policy_change_impact(spark: SparkSession, root: str, old_version: str = "adaptive_a", new_version: str = "adaptive_b") -> DataFrame:
    """Per model, old and new bucket: which gate decisions would change if one policy version replaced the other.

    Every model's scored tradeable signals are decided under both versions in filter mode. Multipliers are averaged over the
    signals that both allow. The two decisions stand in one row, so nothing is joined back.
    """
    policy = tables.read_table(spark, root, "bucket_policy")
    scores = gate.latest_scores(tables.read_table(spark, root, "score_log")).select("model_id", "signal_id", "score")
    columns = ["signal_id", "would_trade", "atr1", *REGIME_COLUMNS]
    rows = merged_signals(spark, root, columns=columns).where(F.col("would_trade")).join(scores, "signal_id")
    kept = rows.columns
    for when, version in (("old", old_version), ("new", new_version)):
        decided = bk.resolve_policy(rows, policy, version).withColumnRenamed("risk_multiplier", "_policy_rm")
        decided = gate.score_gate(decided, mode="filter", row_threshold=F.col("threshold"), row_multiplier=F.col("_policy_rm"))
        kept = [*kept, f"{when}_bucket", f"{when}_ok", f"{when}_multiplier"]
        rows = decided.withColumnsRenamed({"bucket_id": f"{when}_bucket", "proceed": f"{when}_ok", "risk_multiplier": f"{when}_multiplier"}).select(*kept)
    old, new = F.col("old_ok"), F.col("new_ok")
    return rows.groupBy("model_id", "old_bucket", "new_bucket").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(old).alias("allowed_old"), F.count_if(new).alias("allowed_new"),
        F.count_if(new & ~old).alias("newly_allowed"), F.count_if(old & ~new).alias("newly_blocked"),
        *[F.avg(F.when(old & new, F.col(f"{when}_multiplier"))).alias(f"mean_multiplier_{when}") for when in ("old", "new")])


MONDAY = 4 * 86400  # 1970-01-05, the first Monday of the epoch, in seconds


def policy_drift(spark: SparkSession, root: str, policy_version: str = "adaptive_a", window_days: int = 7) -> DataFrame:
    """Per time window and bucket: fill rate and the threshold and multiplier it would suggest, next to what the
    stored policy version says, to show when the policy has gone stale.

    Windows of ``window_days`` follow one another from Monday 1970-01-05 on, start included, end not.
    """
    policy = tables.read_table(spark, root, "bucket_policy")
    default = policy.where(F.col("policy_version") == policy_version).agg(F.max("default_threshold")).first()[0]
    default = bk.DEFAULT_THRESHOLD if default is None else default
    rows = bk.resolve_policy(labelled_dataset(spark, root), policy, policy_version)
    length = window_days * 86400
    start = F.timestamp_seconds(F.floor((F.unix_seconds("ts_gmt") - MONDAY) / length) * length + MONDAY)
    stats = rows.groupBy(start.alias("window_start"), "bucket_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("y_has_fill").cast("double")).alias("fill_rate"),
        F.max("threshold").alias("stored_threshold"), F.max("risk_multiplier").alias("stored_multiplier"))
    return stats.select(
        F.lit(policy_version).alias("policy_version"), "window_start", "bucket_id", "n", "fill_rate",
        bk.suggest_threshold(F.col("n"), F.col("fill_rate"), default).alias("suggested_threshold"), "stored_threshold",
        bk.suggest_multiplier(F.col("fill_rate")).alias("suggested_multiplier"), "stored_multiplier")
