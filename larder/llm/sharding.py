"""Balanced shards that keep equal texts together.

Documents with equal texts are linked.  Every document starts on a shard drawn
from its id; then, in a few joins, groups of linked documents move to the
shard where most of their members are, as long as it has room (balanced label
propagation).  A group larger than a shard moves in pieces.  Documents without
links fill the rest, and a last pass over the order of shards shifts the few
rows at the borders, so that the shards' row counts differ by one at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.frames import corpus_table, ranked, saved

ROW_BYTES = 16
# A text that makes up more than this share of all rows is common; so there are under a thousand of them.
COMMON = 1 / 1000


def open_shards(spark: SparkSession, settled: DataFrame | None, shards: int, room: float) -> DataFrame:
    """Each shard's free rows: one row per shard."""
    every = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    if settled is None:
        return every.withColumn("free", F.lit(room))
    used = settled.groupBy("shard").agg(F.sum("members").alias("used"))
    return every.join(used, "shard", "left").select("shard", (room - F.coalesce("used", F.lit(0))).alias("free"))


def propagate(votes: DataFrame, shards: int, room: float, rounds: int = 4) -> DataFrame:
    """The shard each group settles on: (unit, shard, members).

    ``votes`` counts every group's members per shard.  In each round a group
    asks for the open shard with most of its members; where more ask than fit,
    a drawn share of them is let in and the others ask again.  Groups left
    after the last round take the shard of their first choice.
    """
    spark = votes.sparkSession
    settled = None
    for step in range(rounds):
        left = votes if settled is None else votes.join(settled, "unit", "left_anti")
        free = open_shards(spark, settled, shards, room)
        asked = (
            left.join(F.broadcast(free), "shard")
            .where(F.col("free") > 0)
            .groupBy("unit")
            .agg(F.max(F.struct("count", F.xxhash64("unit", "shard").alias("draw"), "shard", "free")).alias("best"), F.first("members").alias("members"))
            .select("unit", "best.shard", "best.free", "members")
        )
        demand = asked.groupBy("shard").agg(F.sum("members").alias("demand"))
        draw = F.pmod(F.xxhash64("unit", F.lit(step)), F.lit(1 << 20)) / (1 << 20)
        let_in = (
            asked.join(F.broadcast(demand), "shard")
            .where((draw * F.col("demand") < F.col("free")) & (F.col("members") <= F.col("free")))
            .select("unit", "shard", "members")
        )
        settled = saved(let_in if settled is None else settled.unionByName(let_in))
    rest = (
        votes.join(settled, "unit", "left_anti")
        .groupBy("unit")
        .agg(F.max(F.struct("count", "shard")).alias("best"), F.first("members").alias("members"))
        .select("unit", "best.shard", "members")
    )
    return settled.unionByName(rest)


def with_copies(rows: DataFrame, total: int) -> DataFrame:
    """``rows`` with ``copies``: how often the text occurs, null for a text that occurs once.

    The counts of common texts go to every task, and their rows are dealt out by
    id where the others meet their counts, so no task gets all copies of a text.
    """
    groups = saved(rows.groupBy("same").agg(F.count("*").alias("copies")).where("copies > 1"))
    common = F.col("copies") > COMMON * total
    often = groups.where(common).withColumnRenamed("copies", "often")
    others = groups.where(~common).withColumnRenamed("same", "key")
    key = F.when(F.col("often").isNull(), F.col("same")).otherwise(F.xxhash64("doc_id"))
    return (
        rows.join(F.broadcast(often), "same", "left")
        .withColumn("key", key)
        .join(others, "key", "left")
        .withColumn("copies", F.coalesce("often", "copies"))
        .drop("key", "often")
    )


def even_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot (its place in the shard, from 0).

    Shards' row counts differ by one at most.  A null text counts as empty,
    and empty texts are equal texts.  Repeated rows are placed one by one.
    Only ids, sizes and hashes are shuffled, never texts.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = saved(docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("same"),
    ))
    total = rows.count()
    room = max(total / shards, 1.0)
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    pieces = F.ceil(F.col("copies") / F.lit(room))
    unit = F.xxhash64("same", F.pmod(F.xxhash64("doc_id", F.lit(1)), pieces))
    placed = with_copies(rows, total).select(
        "doc_id", "size", "text_crc32", start.alias("start"), F.when(F.col("copies") > 1, unit).alias("unit"))
    votes = placed.where("unit IS NOT NULL").groupBy("unit", F.col("start").alias("shard")).count()
    members = votes.groupBy("unit").agg(F.sum("count").alias("members"))
    homes = saved(propagate(saved(votes.join(members, "unit")), shards, room))

    # Unlinked documents fill what is free: shard k takes the draws up to its upper bound.
    free = open_shards(docs.sparkSession, homes, shards, room).withColumn("free", F.greatest("free", F.lit(0.0)))
    upto = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    bounds = [r.upto for r in free.select("shard", F.sum("free").over(upto).alias("upto")).orderBy("shard").collect()]
    draw = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1 << 30)) / (1 << 30) * F.lit(float(bounds[-1]))
    fill = reduce(lambda above, k: F.when(draw < bounds[k], k).otherwise(above), reversed(range(shards - 1)), F.lit(shards - 1))
    # Linked documents lie in the middle of each shard's run, so that shifts at the borders split no group.
    side = F.when(F.col("unit").isNotNull(), 1).otherwise(2 * F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(2)))
    # Documents without a group are dealt out by id, as equal keys, null ones too, would meet in one task.
    found = homes.select(F.col("unit").alias("key"), F.col("shard").alias("home"))
    lined = placed.withColumn("key", F.coalesce("unit", F.xxhash64("doc_id"))).join(found, "key", "left").select(
        "doc_id", "size", "text_crc32", "unit", F.coalesce("home", fill).alias("home"), side.alias("side"))
    order = [F.col(c) for c in ("home", "side", "unit", "doc_id")]
    low, more = divmod(total, shards)
    at, edge = F.col("at"), more * (low + 1)
    shard = F.when(at < edge, F.floor(at / (low + 1))).otherwise(more + F.floor((at - edge) / max(low, 1)))
    first = F.when(F.col("shard") <= more, F.col("shard") * (low + 1)).otherwise(edge + (F.col("shard") - more) * low)
    return (
        ranked(lined, order, "at")
        .withColumn("shard", shard.cast("int"))
        .select("doc_id", "size", "text_crc32", "shard", (at - first).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, to write the corpus as equally long files that keep copies together."""
    placed = even_shards(corpus_table(spark, root, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
