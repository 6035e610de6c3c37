"""Mixing sources to target weights by a low-discrepancy schedule.

Every source is a stream of its documents in shuffled order, read again from
the start when it ends, and cut into blocks of equally many words.  Slot i of
the mix takes the point frac(i * golden ratio) of the unit interval; the
source whose share covers that point fills the slot with its next block.  The
points spread evenly, so every stretch of the mix keeps the target weights.
Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
BLOCK_WORDS = 1024
CELLS = 4096  # equal parts of the unit interval, to find a point's source by equality


def word_count(text) -> F.Column:
    """Words of a text, split at white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Words to take from each source of `sized` (source, size).

    Sources in order of code point, null last, weigh `weights` in turn and
    share `share` times all words.  No source gives more than `most` times its
    size; what it can't give goes to the others by weight.  Filling sources up
    in order of the level at which each is full, the final level is the
    highest one met: target = min(most * size, level * weight).
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1)
    full = Window.orderBy((most * F.col("source_size") / F.col("weight")), "place")
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything)
             - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))) / F.sum("weight").over(after)
    return (sources.withColumn("place", place.cast("int")).withColumn("weight", weight).withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", F.col("place").alias("source_no"), "source_size",
                    F.least(most * F.col("source_size").cast("double"), F.col("level") * F.col("weight")).alias("target"))
            .withColumn("quota", F.round("target").cast("bigint")))


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """source_no, block and slot of every block that the mix takes."""
    blocks = F.ceil(F.col("quota") / block_words)
    total = targets.agg(F.coalesce(F.sum(blocks), F.lit(0)).alias("n")).first().n
    order = Window.orderBy("source_no")
    shares = (targets.withColumn("blocks", blocks).withColumn("to", F.sum("blocks").over(order) / F.lit(max(total, 1)))
              .withColumn("from", F.coalesce(F.lag("to").over(order), F.lit(0.0))).where("blocks > 0")
              .select("source_no", "from", "to", F.explode(F.sequence(
                  F.floor(F.col("from") * CELLS), F.floor(F.col("to") * CELLS))).alias("cell")))
    stretch = max(1, int(total ** 0.5))
    points = (targets.sparkSession.range(int(total)).withColumnRenamed("id", "slot")
              .withColumn("point", F.pmod((F.col("slot") + 0.5) * GOLDEN, F.lit(1.0)))
              .withColumn("cell", F.floor(F.col("point") * CELLS)).withColumn("stretch", F.floor(F.col("slot") / stretch)))
    filled = points.join(shares, "cell").where("point >= from AND point < to")
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = (filled.groupBy("source_no", "stretch").agg(F.count("*").alias("n"))
              .select("source_no", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")))
    within = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("slot"))
    return (filled.withColumn("within", within).join(counts, ["source_no", "stretch"])
            .select("source_no", (F.col("earlier") + F.col("within") - 1).alias("block"), "slot"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
        block_words: int = BLOCK_WORDS, whole: bool = False, carry: tuple[str, ...] = ("*",)) -> DataFrame:
    """The mix of `docs` (doc_id, text, source), piece by piece.

    Returns `doc` (the input row, whatever its columns, or those that `carry`
    names besides doc_id and source), size, source_no,
    source_size, target, row (a row's number in its source), reading (0 for
    the first time a source is read), slot and taken: the words of one
    document that one slot of the mix holds.  With `whole`, one row holds all
    words of a document and reading, at the slot where it begins.  A document
    that is not taken, or has no words, has one row with taken 0 and no slot.
    The order within a source depends on doc_id alone, so reruns agree.
    """
    sized = docs.select(F.struct(*carry).alias("doc"), word_count(F.col("text")).alias("size"))
    targets = source_targets(sized.select(F.col("doc.source").alias("source"), "size"), weights, share, most)
    counts = sized.groupBy(F.col("doc.source").alias("source")).agg(F.count("*").alias("rows"))
    # Running sums in two steps, through about sqrt(n) buckets of sqrt(n) rows,
    # so that no task sorts a whole source.
    sources = (targets.join(counts, targets.source.eqNullSafe(counts.source)).drop(counts.source)
               .withColumn("buckets", F.ceil(F.sqrt("rows"))))
    placed = (sized.join(sources, sized["doc.source"].eqNullSafe(sources.source))
              .withColumn("shuffled", F.xxhash64("doc.doc_id", F.lit("mix")))
              .withColumn("bucket", F.pmod("shuffled", "buckets")))
    totals = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"))
    order = Window.partitionBy("source_no", "bucket").orderBy("shuffled", "doc.doc_id", "size")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (placed.withColumn("end", F.sum("size").over(upto)).withColumn("nth", F.row_number().over(order))
              .join(totals, ["source_no", "bucket"])
              .withColumn("begin", F.col("words_before") + F.col("end") - F.col("size"))
              .withColumn("row", F.col("rows_before") + F.col("nth")))
    keep = ["doc", "size", "source_no", "source_size", "target", "row"]
    reads = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda r: F.struct(
        r.alias("reading"), (F.col("begin") + r * F.col("source_size")).alias("start"),
        F.least(F.col("begin") + F.col("size") + r * F.col("source_size"), F.col("quota")).alias("stop")))
    read = placed.select(*keep, F.explode_outer(F.filter(reads, lambda r: r.start < r.stop)).alias("r")).select(
        *keep, "r.reading", "r.start", "r.stop")
    first = F.floor(F.col("start") / block_words)
    if whole:
        pieces = read.withColumn("block", first)
    else:
        pieces = read.select("*", F.explode_outer(F.sequence(first, F.floor((F.col("stop") - 1) / block_words))).alias("block"))
        pieces = (pieces.withColumn("start", F.greatest("start", F.col("block") * block_words))
                  .withColumn("stop", F.least("stop", (F.col("block") + 1) * block_words)))
    return (pieces.join(_slots(targets, block_words), ["source_no", "block"], "left")
            # Rounding may leave a source a few slots short; its last blocks end the mix.
            .withColumn("slot", F.coalesce("slot", F.col("block") + F.lit(1 << 62)))
            .select(*keep, "reading", "slot", F.coalesce(F.col("stop") - F.col("start"), F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` as often as the mix takes them, in its order.

    A reading that the end of a source's quota cuts short is kept if at least
    half of its words are taken, so texts stay whole.  Documents without words
    are kept once.
    """
    # The mix is planned on ids; each text then moves to its plan once, and once
    # more into the mix's order.  Repeated rows are counted, so each has its own plan.
    key = F.xxhash64("doc_id", "text", "source").alias("key")
    planned = mix(docs.select("doc_id", "text", "source", key), whole=True, carry=("doc_id", "source", "key"), **options)
    planned = (planned.where("taken > 0 AND 2 * taken >= size OR size = 0")
               .select(F.col("doc.key").alias("key"), "source_no", "row", "slot"))
    nth = F.dense_rank().over(Window.partitionBy("key").orderBy("source_no", "row"))
    rows = docs.select(F.struct("*").alias("doc"), key).withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("key")))
    # Not all of a repeated row's copies need be taken, so copies pair up by rank.
    return (rows.join(planned.withColumn("nth", nth), "key").where(F.col("copy") - F.col("nth") == 0)
            .orderBy("slot", "row").select("doc.*"))


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes of each document.

    Returns doc_id, size, source_size, target (of its source), taken and
    first_slot, one row for each row of `docs`.
    """
    return (mix(docs, carry=("doc_id", "source"), **options).groupBy(F.col("doc.doc_id").alias("doc_id"), "source_no", "row", "size", "source_size", "target")
            .agg(F.sum("taken").alias("taken"), F.min("slot").alias("first_slot"))
            .select("doc_id", "size", "source_size", "target", "taken", "first_slot"))
