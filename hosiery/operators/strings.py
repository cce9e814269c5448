"""Ordered string aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_join(df: DataFrame, value: str, order: list[str], separator: str = ", ",
                 output: str = "joined", partitions: int | None = None) -> DataFrame:
    """All ``value`` texts joined by ``separator`` in ``order``; one row, none
    when there is no non-null value. Duplicates are kept, nulls skipped.

    Built in two levels: rows are range-partitioned on ``order`` and each
    chunk joins its own texts; the final step joins one piece per chunk in
    chunk order. No task collects more than one chunk of rows, though the
    answer itself is one text.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = df.where(F.col(value).isNotNull()).select(*order, value)
    ranged = (rows.repartitionByRange(n, *[F.col(c) for c in order])
              .withColumn("_chunk", F.spark_partition_id()))
    entry = F.struct(*[F.col(c) for c in order], F.col(value).alias("_text"))
    pieces = ranged.groupBy("_chunk").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["_text"]),
                     separator).alias("_piece"))
    whole = pieces.agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_piece"))),
                                 lambda x: x["_piece"]), separator).alias(output),
        F.count(F.lit(1)).alias("_pieces"))
    return whole.where(F.col("_pieces") > 0).select(output)
