"""Repeated log rows, on made-up tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ballotlog.operators import quality as qa
from ballotlog.schema import RAW_LOG

ROW = ("27/10/2024 08:00:00", "INFO", "1", "VOTA", "Eleitor foi habilitado", "A", "/d/2_SP/a_new.csv")


@pytest.fixture(scope="module")
def rows(spark):
    """20,000 different rows, 100 of them twice, and one more row 5,000 times."""
    fields = [F.lit(value).alias(name) for name, value in zip(RAW_LOG.fieldNames(), ROW)]
    common = spark.range(5000).select(*fields)
    different = spark.range(20000).select(F.concat(F.lit("time "), "id").alias("column0"), *fields[1:])
    return different.unionByName(different.limit(100)).unionByName(common).repartition(3).localCheckpoint()


def odd_rows():
    """Rows that differ only in a null, an empty text, a space or a letter's case, each a different number of times."""
    kinds = [ROW, (None, *ROW[1:]), ("", *ROW[1:]), (*ROW[:4], None, *ROW[5:]), (*ROW[:4], "", *ROW[5:]), (*ROW[:4], ROW[4] + " ", *ROW[5:]), (*ROW[:4], ROW[4].upper(), *ROW[5:]), (None,) * 6 + ROW[6:]]
    return [row for n, row in enumerate(kinds) for _ in range(1 + n % 3)]


def test_only_very_common_rows_are_set_apart(rows):
    crowded, others = qa.split_crowded_seconds(rows)
    assert {tuple(r) for r in crowded.distinct().collect()} == {ROW}
    assert (crowded.count(), others.count()) == (5000, 20100)


@pytest.mark.parametrize("report", [qa.dedupe, qa.duplicate_rows])
def test_rows_are_not_combined_before_the_shuffle_that_joins_copies(rows, report):
    plan = report(rows)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[column" not in plan.split("REPARTITION_BY_COL")[1]


def test_dedupe_keeps_each_row_once(spark, rows):
    assert Counter(map(tuple, qa.dedupe(rows).collect())) == Counter({tuple(r) for r in rows.collect()})
    odd = odd_rows()
    assert Counter(map(tuple, qa.dedupe(spark.createDataFrame(odd, RAW_LOG)).collect())) == Counter(set(odd))
    assert qa.dedupe(spark.createDataFrame([], RAW_LOG)).collect() == []


def test_duplicate_rows_counts_every_set_of_copies(spark, rows):
    for table in (rows, spark.createDataFrame(odd_rows(), RAW_LOG), spark.createDataFrame([], RAW_LOG)):
        sizes = Counter(map(tuple, table.collect()))
        assert Counter(map(tuple, qa.duplicate_rows(table).collect())) == Counter((*row, n) for row, n in sizes.items() if n > 1)
