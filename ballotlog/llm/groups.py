"""Joining rows with what their group has in common, when a few groups may be very large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 64


def with_group(rows: DataFrame, key: str, dealt: Column, where: str, **found: Column) -> DataFrame:
    """``rows`` with the aggregates ``found`` over all rows of their ``key``, for groups that ``where`` accepts.

    Groups are aggregated before the shuffle. Their members then look the
    result up in up to ``PARTS`` parts, chosen by ``dealt``, so a very common
    key spreads over many tasks.
    """
    rows = rows.withColumn("_part", F.pmod(F.hash(dealt), F.lit(PARTS)))
    parts = F.bit_or(F.expr("shiftleft(1L, _part)")).alias("_parts")
    groups = rows.groupBy(key).agg(*[value.alias(name) for name, value in found.items()], parts).where(where)
    used = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.getbit("_parts", part) == 1)
    return rows.join(groups.select(key, *found, F.explode(used).alias("_part")), [key, "_part"]).drop("_part")
