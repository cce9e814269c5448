"""Mixing sources to target shares of words.

How often documents are taken stays as close as possible to how often they would be
anyway (in relative entropy), provided that each source gives its target of words and
no document is taken more than a few times. The answer tilts all rates of a source by
one factor on the scale of their odds. Newton's method finds the logarithms of these
factors, for all sources at once: every iteration sums words and slopes per source.

Rates become whole numbers of copies from the longest documents to the shortest:
each length gets its share of extra copies, and what a source is then off by goes to
documents that are short enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hosiery.llm.store import saved, table

WORD = r"[^ \t\n\x0B\f\r]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: A source's rates are found once its words are this close to the target.
TOLERANCE = 1e-9
NEWTON_STEPS = 8
#: Each pass leaves less than half of what a source is off by, as long as documents are short enough.
CORRECTIONS = 6
RANKED_ROWS = 10_000
_FARTHEST = 40.0


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` and ``source_size``.

    Sources, in code-point order with null last, have the ``weights`` in turn and share
    all words by them. No target exceeds ``most`` times its source; the excess goes to the
    others by weight.
    """
    numbered = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1))
    limited = numbered.withColumn("limit", F.col("source_size") * most)
    # Sources that reach their limits come first. The share a unit of weight gets rises
    # with each of them and falls with the others.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (limited.withColumn("share", share).withColumn("share", F.max("share").over(everything))
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("share") * F.col("weight")))
            .select(*sizes.columns, "target"))


def tilted_rates(groups: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``rate`` to groups of documents with ``key`` (their source), ``prior``
    (the rate at which they would be taken anyway, between 0 and ``most``), ``words`` and
    their source's ``target`` and ``source_size``.

    Several iterations run in one job. A source has one group for each different
    ``prior``, of which there are few."""
    odds = F.col("prior") * F.exp("tilt")
    full = F.col("target") >= F.col("source_size") * most
    own = Window.partitionBy("key")
    state = groups.withColumns({"tilt": F.lit(0.0), "low": F.lit(-_FARTHEST), "high": F.lit(_FARTHEST)})
    while True:
        for _ in range(NEWTON_STEPS):
            state = state.withColumn("rate", F.when(full, F.lit(float(most))).otherwise(most * odds / (most - F.col("prior") + odds)))
            state = state.withColumns({"over": F.sum(F.col("words") * F.col("rate")).over(own) - F.col("target"),
                                       "slope": F.sum(F.col("words") * F.col("rate") * (1 - F.col("rate") / most)).over(own)})
            state = state.withColumns({"off": (F.abs("over") > TOLERANCE * F.col("target")) & (F.col("slope") > 0) & (F.col("high") - F.col("low") > TOLERANCE),
                                       "low": F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low")),
                                       "high": F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high")),
                                       "newton": F.try_divide(F.col("tilt") * F.col("slope") - F.col("over"), "slope")})
            inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
            state = state.withColumn("tilt", F.when(~F.col("off"), F.col("tilt")).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2))
        state = saved(state)
        if state.where("off").isEmpty():
            return state.select(*groups.columns, "rate")


def extra_copies(classes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``whole`` and ``extra`` to classes of ``n`` documents of one ``key``, ``size``,
    ``prior`` and ``rate``: all are taken ``whole`` times and ``extra`` of them once more,
    so that each key comes near its ``target`` of words."""
    order = Window.partitionBy("key").orderBy(F.desc("size"), "prior")
    upto, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = classes.withColumn("whole", F.floor("rate"))
    found = found.withColumn("due", F.sum((F.col("rate") - F.col("whole")) * F.col("n")).over(upto))
    found = found.withColumn("extra", F.floor(F.col("due") + 0.5) - F.floor(F.coalesce(F.lag("due").over(order), F.lit(0.0)) + 0.5))
    for _ in range(CORRECTIONS):
        found = found.withColumn("short", F.col("target") - F.sum(F.col("size") * (F.col("whole") * F.col("n") + F.col("extra"))).over(everything))
        free = F.when(F.col("short") < 0, F.col("extra")).when(F.col("whole") < most, F.col("n") - F.col("extra")).otherwise(0)
        found = found.withColumn("free", F.when(F.col("size").between(1, F.abs("short")), free).otherwise(0))
        left = F.abs("short") - F.coalesce(F.sum(F.col("free") * F.col("size")).over(before), F.lit(0))
        moved = F.greatest(F.lit(0), F.least("free", F.floor(left / F.greatest("size", F.lit(1)))))
        found = found.withColumn("moved", moved).withColumn("extra", F.col("extra") + F.signum("short").cast("long") * F.col("moved"))
    return found.select(*classes.columns, "whole", "extra")


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, id_column: str = "doc_id",
                  text_column: str = "text", source_column: str = "source", prior_column: str | None = None) -> DataFrame:
    """How often to take every document for sources to have their shares of all words.

    ``source_targets`` says what the shares are. ``prior_column`` may name the rate at which
    each document would be taken anyway, for example by its quality; it is read
    in hundredths, from 0.01 to just under ``most``, and is 1 where it is null or not given.

    Returns one row per input row: the id, ``size`` (its words, 0 for a null text),
    ``source_size`` and ``target`` (words its source has and is to give), ``taken`` (words
    the mix takes of it) and ``copies``. Null sources are one source. The same rows
    give the same mix; which of several rows with one id and size is taken more often is open.
    Other columns are not read, and an empty table gives an empty result.
    """
    prior = F.coalesce(F.round(F.col(prior_column).cast("double"), 2), F.lit(1.0)) if prior_column else F.lit(1.0)
    docs = saved(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.least(F.greatest(prior, F.lit(0.01)), F.lit(most - 0.01)).alias("prior"))
        .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    classes = saved(docs.groupBy("key", "source", "size", "prior").agg(F.count("*").alias("n")))
    targets = saved(source_targets(classes.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, most)).drop("source")
    rates = tilted_rates(classes.groupBy("key", "prior").agg(F.sum(F.col("size") * F.col("n")).alias("words")).join(targets, "key"), most)
    shares = saved(extra_copies(classes.drop("source").join(rates.drop("words"), ["key", "prior"]), most))

    # Documents of one class are ranked by a hash of their ids, in parts where they are many.
    same = ["key", "size", "prior"]
    dealt = docs.drop("source").join(shares, same).withColumn("place", F.xxhash64(F.col("id").cast("string"))).withColumn(
        "part", F.pmod("place", F.ceil(F.col("n") / RANKED_ROWS)))
    counted = dealt.groupBy(*same, "part").agg(F.count("*").alias("rows"))
    earlier = counted.select(*same, "part", (F.sum("rows").over(Window.partitionBy(*same).orderBy("part")) - F.col("rows")).alias("earlier"))
    rank = F.row_number().over(Window.partitionBy(*same, "part").orderBy("place", "id"))
    ranked = dealt.withColumn("rank", rank).join(earlier, [*same, "part"])
    copies = F.col("whole") + (F.col("rank") + F.col("earlier") <= F.col("extra")).cast("long")
    return ranked.select(F.col("id").alias(id_column), "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix_documents(table(spark, data_dir, "documents"))
