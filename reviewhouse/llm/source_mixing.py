"""Mix sources to target weights: fixed-length blocks of words dealt to output shards.

Each source's documents are laid end to end, in hashed order, and cut into
blocks of equally many words, smaller ones for tiny sources. Every slot of an output shard draws its source,
so a shard's source counts are a multinomial draw; slots drawn beyond a
source's total go to sources still short, which makes the totals exact. A
source's slots run through its blocks in a pseudorandom order, a new one for
each pass, so no block is used again before all others have been. Slots and
blocks meet in a join on the block's number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_SLOTS = 1024
#: Parts in which each source is laid out, so that a large source is no single task's work.
LANES = 1024
_STEP = 2_147_483_647  # a prime above the number of blocks: multiples of it visit each block once


def source_targets(sizes: DataFrame, weights: DataFrame, most_uses: int = 3) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    All words of ``sizes(source, size)`` are shared out by
    ``weights(source, weight)``. No target exceeds ``most_uses`` times its
    source; what is over is shared again among the others by weight. Sources
    are matched null-safe; one without a positive weight gets nothing.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    table = totals.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")),
                        "left").select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
    # From the source that fills first: all are full up to the one whose share fits.
    ranked = Window.orderBy(F.when(F.col("weight") > 0, F.col("source_size") / F.col("weight")).asc_nulls_last(),
                            F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, after = ranked.rowsBetween(Window.unboundedPreceding, -1), ranked.rowsBetween(0, Window.unboundedFollowing)
    full = F.when(F.col("weight") > 0, F.col("source_size") * most_uses).otherwise(0)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (table.withColumn("level", F.when(F.col("weight") > 0, level))
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= full, F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("weight") > 0, F.least(full.cast("double"), F.coalesce(F.col("level") * F.col("weight"),
                                                                                      full.cast("double"))))
                    .otherwise(0.0).alias("target")))


def source_blocks(size: int, target: float, most_uses: int, block_words: int) -> tuple[int, int, int]:
    """A source's words per block, its blocks, and how many blocks come closest to its target.

    Where a source or its target has only a few blocks' words, its blocks are
    smaller, so that it misses its target by an eighth at most.
    """
    width = min(block_words, max(1, int(min(size, target or size)) // 4))
    blocks = -(-size // width)
    return width, blocks, min(round(target * blocks / size), most_uses * blocks)


def mix_sources(docs: DataFrame, weights: DataFrame, most_uses: int = 3, seed: int = 7,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Deal the words of ``docs(doc_id, text, source)`` to output shards by ``weights(source, weight)``.

    Returns two tables. The first has a row per document: ``doc_id, source,
    size, source_size, target``. The second is the mix: ``shard, slot, source,
    doc_id, text_hash, first_word, n_words``, a run of words (from 0) for each document in
    a slot's block. No word is used more than ``most_uses`` times. Null and
    blank texts have no words; documents without a source are a source of
    their own. One row per source passes through the driver.
    """
    spark = docs.sparkSession
    sizes = written(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("source").cast("string").alias("source"),
                                F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                    "sizes")
    targets = source_targets(sizes, weights, most_uses)
    plan = targets.where("source_size > 0").orderBy(F.col("source").asc_nulls_last()).collect()
    numbers = spark.createDataFrame(
        [(i, r["source"], r["source_size"], *source_blocks(r["source_size"], r["target"], most_uses, block_words))
         for i, r in enumerate(plan)], "number int, source string, source_size long, width long, blocks long, quota long")
    described = sizes.join(F.broadcast(targets.withColumnRenamed("source", "_source")),
                           F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "text_hash")

    # Lay each source's documents end to end.
    placed = (sizes.where("size > 0").join(F.broadcast(numbers.withColumnRenamed("source", "_source")),
                                           F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("lane", F.pmod(F.xxhash64(F.coalesce("doc_id", "text_hash"), F.lit(seed)), F.lit(LANES))))
    lanes = placed.groupBy("number", "lane").agg(F.sum("size").alias("words"))
    lanes = lanes.select("number", "lane", (F.sum("words").over(Window.partitionBy("number").orderBy("lane"))
                                            - F.col("words")).alias("lane_start"))
    within = Window.partitionBy("number", "lane").orderBy("doc_id", "size", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    laid = (placed.withColumn("end", F.sum("size").over(within)).join(lanes, ["number", "lane"])
            .withColumn("start", F.col("lane_start") + F.col("end") - F.col("size"))
            .withColumn("past", F.col("start") + F.col("size")))
    block_start = F.col("block") * F.col("width")
    pieces = (laid.select("number", "source", "doc_id", "text_hash", "width", "start", "past", F.explode(F.sequence(
                  F.expr("start DIV width"), F.expr("(past - 1) DIV width"))).alias("block"))
              .select("number", "source", "doc_id", "text_hash", "block",
                      (F.greatest("start", block_start) - F.col("start")).alias("first_word"),
                      (F.least("past", block_start + F.col("width")) - F.greatest("start", block_start)).alias("n_words")))

    # Draw a source for each slot of each shard.
    quotas = [r["quota"] for r in numbers.orderBy("number").collect()]
    slots = sum(quotas)
    reach = [sum(quotas[:i + 1]) / max(slots, 1) for i in range(len(quotas))]
    chance = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    bounds = F.array(*[F.lit(x) for x in reach[:-1]]) if len(reach) > 1 else F.array().cast("array<double>")
    drawn = spark.range(slots).select(
        F.floor(F.col("id") / SHARD_SLOTS).alias("shard"), F.col("id").alias("slot"), chance.alias("chance")).select(
        "shard", "slot", F.size(F.filter(bounds, lambda x: x <= F.col("chance"))).alias("number"))
    per_shard = drawn.groupBy("number", "shard").agg(F.count("*").alias("n"))
    earlier = per_shard.select("number", "shard", (F.sum("n").over(Window.partitionBy("number").orderBy("shard"))
                                                   - F.col("n")).alias("earlier"))
    turns = (drawn.withColumn("turn", F.row_number().over(Window.partitionBy("number", "shard").orderBy("slot")))
             .join(earlier, ["number", "shard"])
             .select("shard", "slot", "number", (F.col("earlier") + F.col("turn") - 1).alias("turn"))
             .join(F.broadcast(numbers.select("number", "quota")), "number"))
    # The draws miss the totals by about the square root of the slots; those few change places.
    over = turns.where("turn >= quota").select("shard", "slot", F.row_number().over(Window.orderBy("slot")).alias("rank"))
    got = drawn.groupBy("number").agg(F.count("*").alias("got"))
    short = (numbers.join(got, "number", "left").withColumn("got", F.coalesce("got", F.lit(0)))
             .where("got < quota").select("number", F.explode(F.expr("sequence(got, quota - 1)")).alias("turn"))
             .select("number", "turn", F.row_number().over(Window.orderBy("number", "turn")).alias("rank")))
    dealt = (turns.where("turn < quota").select("shard", "slot", "number", "turn")
             .unionByName(over.join(short, "rank").select("shard", "slot", "number", "turn")))

    # Each pass over a source visits its blocks in another order.
    visit = (dealt.join(F.broadcast(numbers.select("number", "blocks")), "number")
             .withColumn("round", F.floor(F.col("turn") / F.col("blocks")))
             .select("shard", "slot", "number", F.pmod(
                 (F.col("turn") % F.col("blocks")) * (F.lit(_STEP) % F.col("blocks"))
                 + F.pmod(F.xxhash64("number", "round", F.lit(seed)), F.col("blocks")), F.col("blocks")).alias("block")))
    mix = visit.join(pieces, ["number", "block"]).select("shard", "slot", "source", "doc_id", "text_hash",
                                                            "first_word", "n_words")
    return described, mix


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The text of each run of words in ``mix``, single-spaced: ``shard, slot, source, doc_id, text``.

    Texts are found by ``doc_id``, null or not, and hash; of equal rows one is read.
    """
    key = lambda text_hash: F.struct("doc_id", text_hash.alias("text_hash")).alias("key")
    words = (docs.select(key(F.xxhash64("text")), "text").groupBy("key").agg(F.first("text").alias("text"))
             .select("key", F.regexp_extract_all("text", F.lit(f"({WORD})")).alias("words")))
    return mix.withColumn("key", key(F.col("text_hash"))).join(words, "key").select(
        "shard", "slot", "source", "doc_id",
        F.array_join(F.slice("words", (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), " ").alias("text"))
