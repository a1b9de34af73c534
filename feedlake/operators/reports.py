"""Operational measures of the feed: consumer lag, delivery latency, landing delay.

All are grouped aggregates with map-side partial aggregation; none collects
rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.time import seconds_between


def consumer_lag(messages: DataFrame, commits: DataFrame, threshold: int = 1000) -> DataFrame:
    """Backlog per (consumer_group, topic) from the latest commits against the newest offsets.

    ``end`` of a partition is its greatest offset + 1; a group's ``committed``
    is its greatest committed offset (the next offset to read).  Partition lag
    is ``max(end - committed, 0)``, a missing commit counting as 0.  Groups and
    topics come from the commit log; partitions from the messages.
    """
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + F.lit(1)).alias("end_offset"))
    committed = commits.groupBy("consumer_group", "topic", "partition").agg(F.max("committed_offset").alias("committed"))
    pairs = commits.select("consumer_group", "topic").distinct()
    per_partition = (
        pairs.join(ends, "topic")
        .join(committed, ["consumer_group", "topic", "partition"], "left")
        .select(
            "consumer_group",
            "topic",
            "partition",
            F.greatest(F.col("end_offset") - F.coalesce(F.col("committed"), F.lit(0)), F.lit(0)).alias("lag"),
            F.col("committed").isNull().alias("uncommitted"),
        )
    )
    per_group = per_partition.groupBy("consumer_group", "topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("lag").alias("lag"),
        F.max("lag").alias("max_partition_lag"),
        F.sum(F.col("uncommitted").cast("long")).alias("uncommitted_partitions"),
    )
    out = pairs.join(per_group, ["consumer_group", "topic"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "consumer_group",
        "topic",
        F.coalesce("partitions", zero).alias("partitions"),
        F.coalesce("lag", zero).alias("lag"),
        F.coalesce("max_partition_lag", zero).alias("max_partition_lag"),
        F.coalesce("uncommitted_partitions", zero).alias("uncommitted_partitions"),
        (F.coalesce("lag", zero) > F.lit(threshold)).alias("over_threshold"),
    )


def retention_loss(messages: DataFrame, commits: DataFrame, retention: str, now: Column) -> DataFrame:
    """Per (consumer_group, topic) of the commits: messages that expired, and those lost because the group had not read them.

    A message expires ``retention`` after its timestamp; those that have by ``now``
    count.  A group had read one if a commit made before it expired lies above its
    offset.  The greatest commit so far is carried from hour to hour, so a busy
    partition is searched in hourly pieces.
    """
    place = ["consumer_group", "topic", "partition"]
    once = messages.groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("sent_at"))
    expired = once.withColumn("at", F.col("sent_at") + F.expr(f"INTERVAL {retention}")).where(F.col("at") <= now)
    groups = commits.select("consumer_group", "topic").distinct()
    marks = commits.select(*place, F.col("committed_at").alias("at"), F.col("committed_offset").alias("read_to"))
    both = expired.join(groups, "topic").unionByName(marks, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "at"))
    hours = both.groupBy(*place, "hour").agg(F.max("read_to").alias("in_hour"))
    earlier = Window.partitionBy(*place).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*place, "hour", F.max("in_hour").over(earlier).alias("carried"))
    # The default frame holds all rows of the same instant, so a commit at the moment of expiry counts.
    so_far = F.max("read_to").over(Window.partitionBy(*place, "hour").orderBy("at"))
    judged = both.withColumn("so_far", so_far).where(F.col("offset").isNotNull()).join(carried, [*place, "hour"])
    lost = F.coalesce(F.greatest("so_far", "carried") <= F.col("offset"), F.lit(True))
    counts = judged.groupBy("consumer_group", "topic").agg(
        F.count(F.lit(1)).alias("expired"),
        F.count_if(lost).alias("lost"),
        F.min(F.when(lost, F.col("sent_at"))).alias("first_lost_at"),
        F.max(F.when(lost, F.col("sent_at"))).alias("last_lost_at"),
    )
    return groups.join(counts, ["consumer_group", "topic"], "left").select(
        "consumer_group", "topic", F.coalesce("expired", F.lit(0)).alias("expired"), F.coalesce("lost", F.lit(0)).alias("lost"),
        (F.col("lost") / F.col("expired")).alias("lost_share"), "first_lost_at", "last_lost_at",
    )


def with_latency(df: DataFrame, start_col: str = "event_ts", end_col: str = "ingest_ts") -> DataFrame:
    """Rows with a known ``end_col`` and their ``latency`` in seconds (may be negative)."""
    return df.where(F.col(end_col).isNotNull()).withColumn("latency", seconds_between(start_col, end_col))


def latency_report(df: DataFrame, by: Sequence[str] = ("league",), slo_s: float = 5.0) -> DataFrame:
    """Exact P50 and P99 latency per group against the latency target.

    ``pX`` is the least latency with at least X% of the group's rows at or
    below it (see ``exact_percentiles``, which never gathers a group in one
    task).  Use ``latency_quantiles`` for cheaper approximate dashboards.
    """
    lat = with_latency(df)
    stats = lat.groupBy(*by).agg(
        F.count(F.lit(1)).alias("updates"),
        F.max("latency").alias("max_s"),
        F.avg((F.col("latency") > F.lit(slo_s)).cast("double")).alias("share_over_slo"),
    )
    pct = exact_percentiles(lat, by, "latency", (50, 99)).withColumnsRenamed({c: f"{c}__p" for c in by})
    return stats.join(pct, _same(by, "__p")).select(
        *by, "updates", F.col("p50").alias("p50_s"), F.col("p99").alias("p99_s"), "max_s", "share_over_slo",
        (F.col("p99") > F.lit(slo_s)).alias("slo_breach"),
    )


def _same(columns: Sequence[str], suffix: str) -> Column:
    """Whether columns equal those with the suffix, null matching null."""
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"{c}{suffix}")) for c in columns])


def latency_quantiles(df: DataFrame, by: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate P50, P95 and P99 latency per group in one streaming-friendly pass.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group's size), merged map-side before the shuffle.
    """
    lat = with_latency(df)
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return lat.groupBy(*by).agg(F.count(F.lit(1)).alias("updates"), q.alias("q")).select(
        *by, "updates", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s")
    )


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    percents: Sequence[int],
) -> DataFrame:
    """Exact percentiles per group without gathering a group's values in one task.

    ``pX`` is the least value with at least X% of the group's rows at or below
    it: the r-th smallest with ``r = ceil(X * n / 100)``.  Pass one counts rows
    per (group, value bucket) -- a partial aggregate, so a hot group costs one
    counter per bucket -- and finds, by running sums over the buckets, the
    bucket holding each target rank.  Buckets widen with the value (by 1/4096 of
    it), so that even times from bad clocks fall into some hundred thousand at
    most.  Pass two reads only the rows of those
    buckets, counts them per distinct value, and picks the exact value.  The
    result has one row per group with a column ``p<X>`` per percent.
    """
    keys = list(by)
    size = F.floor(F.log1p(F.abs(value)) * 4096).cast("long")
    bucket = F.when(F.col(value) >= 0, size).otherwise(-size - 1)
    hist = df.groupBy(*keys, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    running = hist.withColumns(
        {
            "cum": F.sum("n").over(Window.partitionBy(*keys).orderBy("bucket")),
            "total": F.sum("n").over(Window.partitionBy(*keys)),
        }
    )
    pct = F.explode(F.array(*[F.lit(int(p)) for p in percents])).alias("pct")
    ranked = running.select("*", pct).withColumn(
        "rank", F.expr("(pct * total + 99) div 100")
    )
    targets = ranked.where((F.col("cum") >= F.col("rank")) & (F.col("cum") - F.col("n") < F.col("rank"))).select(
        *keys, "bucket", "pct", (F.col("rank") - (F.col("cum") - F.col("n"))).alias("rank_in_bucket")
    )
    targets = targets.withColumnsRenamed({c: f"{c}__t" for c in [*keys, "bucket"]})
    rows = df.select(*keys, F.col(value), bucket.alias("bucket")).join(targets, _same([*keys, "bucket"], "__t"))
    per_value = rows.groupBy(*keys, "pct", "rank_in_bucket", value).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys, "pct").orderBy(value)
    picked = per_value.withColumn("cum", F.sum("c").over(w)).where(
        (F.col("cum") >= F.col("rank_in_bucket")) & (F.col("cum") - F.col("c") < F.col("rank_in_bucket"))
    )
    return picked.groupBy(*keys).pivot("pct", [int(p) for p in percents]).agg(F.first(value)).select(
        *keys, *[F.col(str(int(p))).alias(f"p{int(p)}") for p in percents]
    )
