"""Shards of nearly equal size on a consistent-hash ring with bounded loads.

Every shard owns many points, its virtual nodes, on a ring of cells, and a document belongs to
the first point clockwise of the cell that its id hashes to. No shard takes more than its
capacity: what overflows a full shard continues clockwise to the next one with room. Documents
are added up by cell first, so the ring is walked over a table of fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.storage import read
from feedlake.session import run_dir

SHARDS = 24
#: Places on the ring at which documents and virtual nodes can lie.
CELLS = 1 << 16
VIRTUAL_NODES = 64
#: How far a shard may exceed the mean size. Without slack all shards fill up; with more, fewer documents move when shards are added.
SLACK = 0.0
#: What a document counts for beside its text, in bytes.
ROW_BYTES = 8

_PIECES = "array<struct<start:bigint,shard:int>>"


def _cells(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def ring(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """The ring's arcs: each virtual node with the `cells` that lead to it, and all shards in the order met clockwise from it.

    A shard's points depend on its number alone, so another shard takes cells only into itself.
    """
    point = F.struct(
        F.pmod(F.xxhash64("shard", "node"), F.lit(CELLS)).cast("int").alias("cell"), F.xxhash64("node", "shard").alias("tie"), "shard"
    )
    nodes = spark.range(shards * virtual_nodes).select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("node"))
    whole = nodes.agg(F.sort_array(F.collect_list(point)).alias("points")).withColumn("owners", F.transform("points", lambda p: p["shard"]))
    points, owners, n = F.col("points"), F.col("owners"), shards * virtual_nodes

    def arc(p: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(points, i - 1)["cell"]).otherwise(F.lit(-1))
        wrapped = F.when(i == 0, _cells(F.get(points, F.lit(n - 1))["cell"] + 1, F.lit(CELLS - 1))).otherwise(F.array().cast("array<int>"))
        return F.struct(
            i.alias("arc"),
            F.concat(_cells(before + 1, p["cell"]), wrapped).alias("cells"),
            F.array_distinct(F.concat(F.slice(owners, i + 1, n), F.slice(owners, F.lit(1), i))).alias("clockwise"),
        )

    # An outer generator: before any other, Spark would evaluate the list twice more to test it.
    return whole.select(F.inline_outer(F.transform(points, arc)))


def _fill(arcs: Column, capacity: Column, shards: int) -> Column:
    """Which shard takes each stretch of each arc: a list of (arc, start, shard), where `start` counts the bytes before it in the arc."""

    def offer(left: Column, shard: Column, size: Column) -> Column:
        take = F.least(left["rest"], F.greatest(capacity - F.get(left["loads"], shard), F.lit(0)))
        loads = F.transform(left["loads"], lambda x, i: F.when(i == shard, x + take).otherwise(x))
        piece = F.array(F.struct((size - left["rest"]).alias("start"), shard.alias("shard")))
        takes = take > 0
        return F.struct(
            (left["rest"] - take).alias("rest"),
            F.when(takes, loads).otherwise(left["loads"]).alias("loads"),
            F.when(takes, F.concat(left["pieces"], piece)).otherwise(left["pieces"]).alias("pieces"),
        )

    def place(state: Column, arc: Column) -> Column:
        begin = F.struct(arc["size"].alias("rest"), state["loads"].alias("loads"), F.array().cast(_PIECES).alias("pieces"))
        end = F.aggregate(arc["clockwise"], begin, lambda left, shard: offer(left, shard, arc["size"]))
        kept = lambda e: F.struct(e["loads"].alias("loads"), F.concat(state["arcs"], F.array(F.struct(arc["arc"].alias("arc"), e["pieces"].alias("pieces")))).alias("arcs"))
        return F.get(F.transform(F.array(end), kept), F.lit(0))

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast(f"array<struct<arc:int,pieces:{_PIECES}>>").alias("arcs")
    )
    return F.aggregate(arcs, start, place, lambda s: s["arcs"])


def assign_shards(
    docs: DataFrame, shards: int = SHARDS, slack: float = SLACK, virtual_nodes: int = VIRTUAL_NODES, work: str | None = None
) -> DataFrame:
    """Put documents into `shards` shards of nearly equal size.

    Returns (doc_id, size, text_crc32, shard, slot), one row per input row. `size` is the text's
    length in UTF-8 plus ROW_BYTES, and `slot` numbers a shard's rows from 0. A null text counts
    as an empty one. Rows that repeat an id lie side by side on the ring, and rows without an id
    share one place. An empty table gives no rows; other columns are ignored.

    No shard exceeds the mean size by more than `slack` and a few documents. With another shard, about
    one document in `shards` moves to it, and few others move. Only ids, sizes and checksums are shuffled. They
    and the cells' shards are written to the folder `work`, by default a new one under the shared folder.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    work = work or run_dir(spark, "shards")
    docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64("doc_id").alias("place"), F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell"),
    ).write.parquet(f"{work}/sizes")
    rows = spark.read.parquet(f"{work}/sizes")

    cells = rows.groupBy("cell").agg(F.sum("size").alias("size"))
    arcs = ring(spark, shards, virtual_nodes)
    of_arc = arcs.select("arc", "clockwise", F.explode("cells").alias("cell")).join(cells, "cell")
    sized = of_arc.groupBy("arc").agg(F.sum("size").alias("size"), F.first("clockwise").alias("clockwise"))
    whole = sized.agg(F.sort_array(F.collect_list(F.struct("arc", "size", "clockwise"))).alias("arcs"), F.sum("size").alias("total"))
    capacity = F.ceil(F.col("total") * (1 + slack) / shards)
    pieces = whole.select(F.inline_outer(_fill(F.col("arcs"), capacity, shards)))
    before = F.sum("size").over(Window.partitionBy("arc").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    of_arc.withColumn("before", F.coalesce(before, F.lit(0))).join(pieces, "arc").select("cell", "before", "pieces").write.parquet(f"{work}/cells")
    held = spark.read.parquet(f"{work}/cells")  # one row a cell at most

    # Within a cell rows keep one order, by which they are dealt to shards and numbered.
    order = ("place", "doc_id", "text_crc32", "size")
    ahead = F.sum("size").over(Window.partitionBy("cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    middle = F.col("before") + F.coalesce("ahead", F.lit(0)) + F.col("size") / 2
    dealt = rows.withColumn("ahead", ahead).join(held, "cell")
    dealt = dealt.withColumn("shard", F.element_at(F.filter("pieces", lambda p: p["start"] <= middle), -1)["shard"]).drop("before", "pieces", "ahead")
    counts = dealt.groupBy("cell", "shard").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("earlier", F.coalesce(earlier, F.lit(0))).groupBy("cell").agg(F.collect_list(F.struct("shard", "earlier")).alias("offsets"))
    nth = F.row_number().over(Window.partitionBy("cell", "shard").orderBy(*order)) - 1
    slot = F.filter("offsets", lambda o: o["shard"] == F.col("shard"))[0]["earlier"] + F.col("nth")
    return dealt.withColumn("nth", nth).join(offsets, "cell").select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shard and its place there; the shards' sizes in bytes are nearly equal."""
    placed = assign_shards(read(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
