"""Version histories (slowly changing dimension, type 2) from change events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hosiery.operators.scan import running_aggregate

LISTED_STEPS = 64


def version_history(images: DataFrame, deletes: DataFrame | None, key: str, order: str,
                    ts: str, attributes: list[str]) -> DataFrame:
    """One row per version of each key.

    ``images`` hold (key, order, ts, *attributes) for every after-image in
    message order. A version starts at the first image of a key and at each
    image whose attributes differ from the previous image; repeated identical
    images start nothing. ``deletes`` hold (key, order, ts) of delete events.
    valid_to is the time of the next version start or of a delete after the
    version began, whichever comes first; null while the version is current.

    Columns: key, version, *attributes, valid_from, valid_to.
    """
    by_key = Window.partitionBy(key).orderBy(order)
    attrs = F.struct(*[F.col(a) for a in attributes])
    starts = (images.withColumn("_prev", F.lag(attrs).over(by_key))
              .where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(attrs))
              .select(key, order, ts, *attributes, F.lit(False).alias("_is_delete")))
    events = starts
    if deletes is not None:
        events = starts.unionByName(
            deletes.select(key, order, ts, F.lit(True).alias("_is_delete")),
            allowMissingColumns=True)
    bounded = events.withColumn("_next_ts", F.lead(ts).over(by_key))
    versions = bounded.where(~F.col("_is_delete"))
    return versions.select(
        key,
        F.row_number().over(by_key).cast("int").alias("version"),
        *attributes,
        F.col(ts).alias("valid_from"),
        F.col("_next_ts").alias("valid_to"))


def _steps(versions: DataFrame, key: str, value: Column) -> DataFrame:
    """The times at which another version of a key comes into force, as (key, at, held), where
    ``held`` is null from the end of the last one on. Of several versions in force the highest counts."""
    spans = versions.where("valid_to is null or valid_from < valid_to").select(key, "version", "valid_from", "valid_to", value.alias("value"))
    by_start = Window.partitionBy(key).orderBy("valid_from", "version")
    following = F.lead("valid_from").over(by_start)
    marked = spans.withColumn("overlaps", following.isNotNull() & (F.col("valid_to").isNull() | (following < F.col("valid_to"))))
    marked = marked.withColumn("overlaps", F.max("overlaps").over(Window.partitionBy(key)))
    # Change times nearly always rise with versions. Then a span's start decides over the end of the one before.
    ends = F.explode(F.array(F.struct(F.col("valid_from").alias("at"), F.struct("version", "value").alias("held")),
                             F.struct(F.col("valid_to").alias("at"), F.lit(None).alias("held"))))
    plain = marked.where("not overlaps").select(key, ends.alias("end")).select(key, "end.*").where("at is not null")
    late = marked.where("overlaps")
    times = late.select(F.col(key).alias("_of"), F.explode(F.array("valid_from", "valid_to")).alias("at")).where("at is not null").distinct()
    in_force = (F.col("_of") == F.col(key)) & (F.col("valid_from") <= F.col("at")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    mixed = times.join(late, in_force, "left").select(
        F.col("_of").alias(key), "at", F.when(F.col("version").isNotNull(), F.struct("version", "value")).alias("held"))
    return plain.unionByName(mixed).groupBy(key, "at").agg(F.max_by("held", "held.version").alias("held"))


def with_version_in_force(rows: DataFrame, key: str, at: str, versions: DataFrame, attributes: list[str]) -> DataFrame:
    """Adds to each row the ``attributes`` of its ``key``'s version that was in force ``at`` its time;
    null where none was.

    ``versions`` is a ``version_history`` of the same key column. A key's history is joined to its rows as one
    list, so rows move once. Where keys have more than ``LISTED_STEPS`` changes, their rows and changes are put in one
    order by time instead, and the last change before each row is carried on.
    """
    steps = _steps(versions, key, F.struct(*attributes)).select(F.col(key).alias("_key"), F.struct("at", "held").alias("_step"))
    histories = steps.groupBy("_key").agg(F.collect_list("_step").alias("_steps")).checkpoint()
    is_long = F.size("_steps") > LISTED_STEPS
    now = F.array_max(F.filter("_steps", lambda step: step["at"] <= F.col(at)))["held"]["value"]
    held = [now[a].alias(a) for a in attributes]
    if histories.where(is_long).isEmpty():
        return rows.join(histories, F.col(key) == F.col("_key"), "left").select(*rows.columns, *held)
    listed = rows.join(histories.withColumn("_steps", F.when(~is_long, F.col("_steps"))), F.col(key) == F.col("_key"), "left").withColumn(
        "_long", F.col("_key").isNotNull() & F.col("_steps").isNull()).checkpoint()
    return listed.where("not _long").select(*rows.columns, *held).unionByName(
        _carried(listed.where("_long").select(rows.columns), key, at, histories.where(is_long), attributes))


def _carried(rows: DataFrame, key: str, at: str, histories: DataFrame, attributes: list[str]) -> DataFrame:
    """``with_version_in_force`` in one order by time, so that the rows of a hot key are spread over several
    tasks, and no row meets more than one version."""
    steps = histories.select("_key", F.explode("_steps").alias("_step")).select(
        "_key", F.col("_step.at").alias("_at"), F.lit(0).alias("_kind"), F.struct("_step.held").alias("_step"))
    timed = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.struct(*rows.columns).alias("_row"))
    held = running_aggregate(steps.unionByName(timed, allowMissingColumns=True), "_key", ["_at", "_kind"], {"_last": "_step"}, how="last")
    return held.where("_kind = 1").select("_row.*", *[F.col("_last.held.value")[a].alias(a) for a in attributes])
