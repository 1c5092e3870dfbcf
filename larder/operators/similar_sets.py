"""Find all pairs of similar sets without comparing every set with every other.

The similarity and the sizes of two sets limit how many items only one of them
has.  Items are dealt out to parts by their hash, half as many parts as there
may be such items and one more, so two similar sets differ by at most one item
in some part.  Sets meet only if what they have in a part is equal, or becomes
so when one of them leaves an item out, which sets made of the same common
items rarely do.  They also meet only if their sizes allow the similarity.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import checkpoint_root


def possible_pairs(sets: DataFrame, least: float) -> DataFrame:
    """(id_a, id_b): all pairs of ``sets`` (id, items) whose similarity may be ``least`` or more, the smaller set first."""
    # A similar set that is not smaller lies in the same band of sizes or in the next.
    hashes = F.array_sort(F.transform("items", lambda item: F.xxhash64(item)))
    sized = sets.select("id", F.size("items").alias("size"), hashes.alias("hashes"))
    # Each item flips one of 64 bits, so two sets differ in at least as many items as bits.
    sized = sized.withColumn("bits", F.expr("aggregate(hashes, 0L, (bits, h) -> bits ^ shiftleft(1L, cast(pmod(h, 64) AS INT)))"))
    band = F.floor(F.log(F.col("size")) / -log(least) + 1e-9)
    largest = F.floor(F.pow(F.lit(1 / least), F.col("band") + 1) + 1e-6)
    apart = F.floor(2 * largest * (1 - least) / (1 + least) + 1e-6)

    def meeting(side: DataFrame, whole: tuple[str, str], less: str) -> DataFrame:
        """What each set has in each part, under both names of ``whole``, and that without one of its items, as ``less``."""
        side = side.withColumn("parts", F.floor(apart / 2) + 1).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        side = side.withColumn("own", F.filter("hashes", lambda h: F.pmod(h, F.col("parts")) == F.col("part")))
        named = lambda name, found: F.xxhash64(F.lit(name), "band", "part", found)
        fewer = F.transform("own", lambda h: named(less, F.array_remove("own", h)))
        return side.select("id", "size", "bits", F.explode(F.concat(F.array(*[named(w, F.col("own")) for w in whole]), fewer)).alias("met"))

    a = meeting(sized.withColumn("band", F.explode(F.array(band, band + 1))), ("equal", "b has more"), "a has more").alias("a")
    b = meeting(sized.withColumn("band", band), ("equal", "a has more"), "b has more").alias("b")
    ordered = (F.col("a.size") < F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.id") < F.col("b.id")))
    alike = F.col("a.size") >= F.col("b.size") * least - 1e-6
    alike &= F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= (F.col("a.size") + F.col("b.size")) * (1 - least) / (1 + least) + 1e-6
    return a.join(b, (F.col("a.met") == F.col("b.met")) & ordered & alike).select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct()


def similar_sets(sets: DataFrame, key: str, items: str, least: float) -> DataFrame:
    """(``<key>_a``, ``<key>_b``, similarity) of all pairs of ``sets`` that share at least ``least`` of the items in either.

    ``key`` is unique, ``items`` an array without repeated items or NULL;
    empty sets are similar to nothing.  ``<key>_a`` is the lesser key.  The
    higher ``least`` is, the fewer sets are compared.
    """
    if not 0 < least < 1:
        raise ValueError("the least similarity must lie between 0 and 1")
    checkpoint_root(sets.sparkSession)
    numbered = sets.where(F.size(items) > 0).select(
        F.monotonically_increasing_id().alias("id"), F.col(key).alias("key"), F.col(items).alias("items")).checkpoint()
    met = possible_pairs(numbered, least)
    for side in "ab":
        met = met.join(numbered.select(*[F.col(c).alias(f"{c}_{side}") for c in numbered.columns]), f"id_{side}")
    shared = F.size(F.array_intersect("items_a", "items_b"))
    pairs: list[Column] = [F.least("key_a", "key_b").alias(f"{key}_a"), F.greatest("key_a", "key_b").alias(f"{key}_b")]
    return met.select(*pairs, (shared / (F.size("items_a") + F.size("items_b") - shared)).alias("similarity")).where(F.col("similarity") >= least)
