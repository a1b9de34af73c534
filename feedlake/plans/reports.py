"""Feed-quality and operations reports over the landed and curated updates.

Each job takes ``(spark, root)``; ``*_SQL`` constants state exact results in
DuckDB SQL.  Approximate reports (sketch-based) have no exact SQL; their tests
check the stated error bounds instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.contract import BRONZE_SCHEMA, RECORD_COLUMNS
from feedlake.functions.odds import parse_odds
from feedlake.functions.time import MICROS_PER_HOUR, parse_timestamp, utc_date
from feedlake.operators import normalize as nz
from feedlake.operators import reports as rp
from feedlake.plans.records import curated_updates, normalized_updates
from feedlake.plans.sql_parts import CAST_SELECT, CURATED, NORMALIZED, SILVER_PRIOR, normalized_sql
from feedlake.session import run_dir
from feedlake.sources import tables

RAW_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]


def latency_report(spark: SparkSession, root: str, slo_s: float = 5.0) -> DataFrame:
    """Exact P50/P99 delivery latency (ingest minus event time) per league against the 5 s target."""
    return rp.latency_report(normalized_updates(spark, root), ("league",), slo_s)


def latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency quantiles per league and UTC event day, from mergeable sketches."""
    df = normalized_updates(spark, root).withColumn("dt", utc_date("event_ts"))
    return rp.latency_quantiles(df, ("league", "dt"))


LATE_BUCKETS = (("early", None, 0), ("same_hour", 0, 1), ("next_hour", 1, 2), ("hours", 2, 24), ("days", 24, None))


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """How many whole hours after its event hour each update landed, bucketed per league."""
    df = nz.normalize(tables.bronze_updates(spark, root), carry=("landed_at",))
    h = F.floor(F.unix_micros("landed_at") / F.lit(MICROS_PER_HOUR)) - F.floor(F.unix_micros("event_ts") / F.lit(MICROS_PER_HOUR))
    bucket = None
    for name, lo, hi in LATE_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (h >= F.lit(lo))
        if hi is not None:
            cond = cond & (h < F.lit(hi))
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    per = df.groupBy("league", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("league")))


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: rows failing each required-field rule, rows dropped, and exact copies.

    One pass: identical raw rows are first counted together (a map-side
    combined aggregate), the rules are judged once per distinct row, and the
    weighted results are summed per day.
    """
    raw = tables.bronze_updates(spark, root)
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    flags = distinct_rows.select(
        "dt",
        "n",
        F.col("event_uid").isNull().cast("long").alias("bad_uid"),
        parse_timestamp(F.col("event_ts"), raw.schema["event_ts"].dataType).isNull().cast("long").alias("bad_event_ts"),
        parse_odds(F.col("odds"), raw.schema["odds"].dataType).isNull().cast("long").alias("bad_odds"),
    )
    n = F.col("n")
    return flags.groupBy("dt").agg(
        F.sum(n).alias("rows"),
        F.sum(n * F.col("bad_uid")).alias("bad_uid"),
        F.sum(n * F.col("bad_event_ts")).alias("bad_event_ts"),
        F.sum(n * F.col("bad_odds")).alias("bad_odds"),
        F.sum(n * F.greatest("bad_uid", "bad_event_ts", "bad_odds")).alias("dropped"),
        F.sum(n - F.lit(1)).alias("copies"),
    )


def quarantine(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Write the raw rows normalization rejects, with the reason, as Parquet partitioned by landing dt.

    Returns the quarantined rows read back.  Quarantined plus normalized rows
    equal the input row count.  Small days get one file; adaptive execution
    spreads a day with very many rejected rows over several tasks.
    """
    _good, rejected = nz.split_rejected(raw)
    rejected.hint("rebalance", "dt").write.option("compression", "zstd").partitionBy("dt").parquet(out_root)
    schema = rejected.schema
    return spark.read.schema(schema).option("basePath", out_root).parquet(out_root).select(*RAW_COLUMNS, "reason")


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that normalization drops, set aside with the reason."""
    return quarantine(spark, tables.bronze_updates(spark, root), f"{run_dir(spark, 'quarantine')}/quarantine")


def approx_distinct_updates(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct event uids per league and UTC event day (HyperLogLog++)."""
    df = normalized_updates(spark, root).withColumn("dt", utc_date("event_ts"))
    return df.groupBy("league", "dt").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("event_uid", rsd).alias("distinct_uids_approx")
    )


def approx_heavy_games(spark: SparkSession, root: str, report_share: float = 0.0075) -> DataFrame:
    """Games holding at least about 1% of landed rows, in one pass over the rows.

    Per-game counts are combined map-side, so a hot game costs one counter per
    task; games at or above ``report_share`` of all rows are reported (every
    game at 1% or more, none under 0.5%).  Counts are exact, well within 0.1%.
    """
    per_game = tables.bronze_updates(spark, root).groupBy("game_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = per_game.select(F.sum("est_rows")).scalar()
    return per_game.where(F.col("est_rows") >= F.lit(report_share) * total)


def silver_bronze_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per league: event uids in Silver, in Bronze, in both, and in only one of them.

    A uid's league is its Bronze winner's league when it is in Bronze, else Silver's.
    """
    bronze = curated_updates(spark, root).select("event_uid", F.col("league").alias("b_league"), F.lit(True).alias("in_b"))
    silver = tables.silver_prior(spark, root).select("event_uid", F.col("league").alias("s_league"), F.lit(True).alias("in_s"))
    marked = bronze.join(silver, "event_uid", "full_outer")
    in_b = F.coalesce(F.col("in_b"), F.lit(False))
    in_s = F.coalesce(F.col("in_s"), F.lit(False))
    resolved = marked.select(
        F.when(in_b, F.col("b_league")).otherwise(F.col("s_league")).alias("league"),
        in_b.alias("in_b"),
        in_s.alias("in_s"),
    )

    def count_if(cond):
        return F.sum(cond.cast("long"))

    return resolved.groupBy("league").agg(
        count_if(F.col("in_s")).alias("silver_uids"),
        count_if(F.col("in_b")).alias("bronze_uids"),
        count_if(F.col("in_s") & F.col("in_b")).alias("both"),
        count_if(F.col("in_s") & ~F.col("in_b")).alias("silver_only"),
        count_if(F.col("in_b") & ~F.col("in_s")).alias("bronze_only"),
    )


def revision_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per league: rows, uids, revised uids, the most revisions of one uid, and exact copies."""
    rows = normalized_updates(spark, root)
    distinct_rows = rows.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_uid = distinct_rows.groupBy("league", "event_uid").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows")
    )
    return per_uid.groupBy("league").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("uids"),
        F.sum((F.col("versions") >= 2).cast("long")).alias("revised_uids"),
        F.max("versions").alias("max_revisions"),
        (F.sum("rows") - F.sum("versions")).alias("copies"),
    )


def sample_updates(df: DataFrame, fraction: float, seed: int, key: str = "event_uid") -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The draw is a hash of the seed and the row's key mapped to [0, 1), so it
    does not depend on partitioning or task retries: the same seed and input
    give the same sample on any cluster.
    """
    mask = (1 << 53) - 1
    u = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(mask)).cast("double") / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))


def audit_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20251001) -> DataFrame:
    """A reproducible one-percent sample of curated updates (independent draws in every league)."""
    return sample_updates(curated_updates(spark, root), fraction, seed)


# Reference SQL (DuckDB) ------------------------------------------------------

_LAT = f"""SELECT league, CAST(epoch_us(ingest_ts) - epoch_us(event_ts) AS DOUBLE) / 1000000.0 AS latency
FROM ({NORMALIZED}) n WHERE ingest_ts IS NOT NULL"""

LATENCY_REPORT_SQL = f"""WITH r AS (SELECT league, latency, count(*) OVER (PARTITION BY league) AS n,
    row_number() OVER (PARTITION BY league ORDER BY latency) AS rk FROM ({_LAT}) l),
s AS (SELECT league, max(n) AS updates, min(latency) FILTER (WHERE rk >= (50 * n + 99) // 100) AS p50_s,
    min(latency) FILTER (WHERE rk >= (99 * n + 99) // 100) AS p99_s, max(latency) AS max_s,
    avg(CASE WHEN latency > 5 THEN 1.0 ELSE 0.0 END) AS share_over_slo FROM r GROUP BY league)
SELECT league, updates, p50_s, p99_s, max_s, CAST(share_over_slo AS DOUBLE) AS share_over_slo, p99_s > 5 AS slo_breach FROM s"""

LATE_LANDING_REPORT_SQL = f"""WITH n AS ({normalized_sql(extra="landed_at")}),
h AS (SELECT league, floor(epoch_us(landed_at) / 3600000000) - floor(epoch_us(event_ts) / 3600000000) AS h FROM n),
b AS (SELECT league, CASE WHEN h < 0 THEN 'early' WHEN h = 0 THEN 'same_hour' WHEN h = 1 THEN 'next_hour'
         WHEN h < 24 THEN 'hours' ELSE 'days' END AS bucket FROM h),
c AS (SELECT league, bucket, count(*) AS rows FROM b GROUP BY league, bucket)
SELECT league, bucket, rows, rows / sum(rows) OVER (PARTITION BY league) AS share FROM c"""

VALIDATION_REPORT_SQL = f"""WITH t AS ({CAST_SELECT}, dt AS landing_dt FROM bronze_updates),
v AS (SELECT landing_dt AS dt, count(*) AS rows, count(*) FILTER (WHERE event_uid IS NULL) AS bad_uid,
        count(*) FILTER (WHERE event_ts IS NULL) AS bad_event_ts, count(*) FILTER (WHERE odds IS NULL) AS bad_odds,
        count(*) FILTER (WHERE event_uid IS NULL OR event_ts IS NULL OR odds IS NULL) AS dropped FROM t GROUP BY landing_dt),
d AS (SELECT dt, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM bronze_updates) x GROUP BY dt)
SELECT v.dt, v.rows, v.bad_uid, v.bad_event_ts, v.bad_odds, v.dropped, v.rows - d.distinct_rows AS copies
FROM v JOIN d USING (dt)"""

QUARANTINE_BAD_ROWS_SQL = f"""WITH t AS ({CAST_SELECT}, event_uid AS r_uid, event_ts AS r_ts, ingest_ts AS r_its, odds AS r_odds,
   landed_at, dt, hour, league AS r_league, market AS r_market FROM bronze_updates)
SELECT r_uid AS event_uid, r_ts AS event_ts, r_its AS ingest_ts, r_league AS league, game_id, team_id, player_id,
  r_market AS market, r_odds AS odds, model_version, source_topic, source_partition, source_offset,
  make_timestamp(epoch_us(landed_at)) AS landed_at, dt, hour,
  CASE WHEN event_uid IS NULL THEN 'missing_uid' WHEN event_ts IS NULL THEN 'bad_event_ts' ELSE 'bad_odds' END AS reason
FROM t WHERE event_uid IS NULL OR event_ts IS NULL OR odds IS NULL"""

SILVER_BRONZE_RECONCILIATION_SQL = f"""WITH b AS (SELECT event_uid, league FROM ({CURATED}) c),
s AS (SELECT event_uid, league FROM ({SILVER_PRIOR}) p),
j AS (SELECT coalesce(b.event_uid, s.event_uid) AS uid, CASE WHEN b.event_uid IS NOT NULL THEN b.league ELSE s.league END AS league,
        b.event_uid IS NOT NULL AS in_b, s.event_uid IS NOT NULL AS in_s FROM b FULL OUTER JOIN s ON b.event_uid = s.event_uid)
SELECT league, count(*) FILTER (WHERE in_s) AS silver_uids, count(*) FILTER (WHERE in_b) AS bronze_uids,
  count(*) FILTER (WHERE in_s AND in_b) AS both, count(*) FILTER (WHERE in_s AND NOT in_b) AS silver_only,
  count(*) FILTER (WHERE in_b AND NOT in_s) AS bronze_only FROM j GROUP BY league"""

REVISION_STATS_SQL = f"""WITH n AS ({NORMALIZED}),
d AS (SELECT league, event_uid, count(*) AS versions, sum(c) AS rows FROM (
        SELECT *, count(*) AS c FROM n GROUP BY ALL) x GROUP BY league, event_uid)
SELECT league, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS uids, count(*) FILTER (WHERE versions >= 2) AS revised_uids,
  max(versions) AS max_revisions, CAST(sum(rows) - sum(versions) AS BIGINT) AS copies FROM d GROUP BY league"""
