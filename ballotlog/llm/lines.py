"""Removing repeated runs of lines.

Every line gets a rank, and prefix doubling turns ranks into those of longer and
longer runs. Suffixes of documents that share a rank form an interval with a
common prefix of that many lines, as they would stand together in a suffix
array. A run found only once can't begin a longer repeated one and leaves, so
doubling ends when every rank is unique. All but the first copy of each interval
are deleted; those that overlap join to maximal repeated runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlog.llm.groups import with_group
from ballotlog.llm.storage import saved

OWNER = "_id", "_content"
PLACE = *OWNER, "at"


def _rank(*run: Column) -> Column:
    """A name of 96 bits, so that different runs don't meet in one even in very large tables."""
    return F.struct(F.xxhash64(*run).alias("a"), F.hash(*run).alias("b"))


def _ranks(lines: Column, length: int) -> Column:
    """Ranks of the runs of ``length`` lines that start at each line, doubled from single lines."""
    ranks, done = F.transform(lines, lambda line: _rank(line)), 1
    while done < length:
        step = min(done, length - done)
        ranks = F.get(F.transform(F.array(ranks), _joined(step)), F.lit(0))
        done += step
    return ranks


def _joined(step: int) -> Callable[[Column], Column]:
    """Ranks of runs that are ``step`` longer: each joined with the one ``step`` further on."""

    def join(ranks: Column) -> Column:
        near = F.slice(ranks, F.lit(1), F.greatest(F.size(ranks) - step, F.lit(0)))
        return F.zip_with(near, F.slice(ranks, F.lit(1 + step), F.size(ranks)), lambda a, b: _rank(a, b))

    return join


def _runs(keyed: DataFrame, ranks: Column) -> DataFrame:
    """Where each run starts, and its rank."""
    return keyed.select(*OWNER, F.posexplode(ranks).alias("at", "rank")).where("rank is not null")


def _intervals(runs: DataFrame) -> DataFrame:
    """The runs whose rank occurs at several places, with the ``first`` of these."""
    place = F.struct(*PLACE)
    return with_group(runs, "rank", place, "first != last", first=F.min(place), last=F.max(place)).drop("last")


def _later(intervals: DataFrame, length: int) -> DataFrame:
    """Start and end of each run that is not the first of its interval."""
    return intervals.where(F.struct(*PLACE) != F.col("first")).select(*PLACE, (F.col("at") + length).alias("end"))


def _doubled(runs: DataFrame, length: int) -> list[DataFrame]:
    """Later copies among ``runs`` of ``length`` lines, then among runs twice as long, until none is repeated."""
    found = []
    while True:
        intervals = saved(_intervals(runs), "line-intervals")
        if intervals.isEmpty():
            return found
        found.append(_later(intervals, length))
        ahead = Window.partitionBy(*OWNER).orderBy("at").rangeBetween(length, length)
        runs = intervals.withColumn("next", F.first("rank").over(ahead)).where("next is not null")
        runs = runs.select(*PLACE, _rank(F.col("rank"), F.col("next")).alias("rank"))
        length *= 2


def _joined_runs(later: DataFrame) -> DataFrame:
    """For each document its maximal repeated runs (``_found``): spans that don't overlap."""
    ordered = Window.partitionBy(*OWNER).orderBy("at")
    reached = F.max("end").over(ordered.rangeBetween(Window.unboundedPreceding, -1))
    spans = later.groupBy(*PLACE).agg(F.max("end").alias("end"))
    spans = spans.withColumn("opens", F.coalesce(F.col("at") > reached, F.lit(True)).cast("int"))
    runs = spans.withColumn("run", F.sum("opens").over(ordered)).groupBy(*OWNER, "run").agg(F.min("at").alias("at"), F.max("end").alias("end"))
    return runs.groupBy(*OWNER).agg(F.collect_list(F.struct("at", "end")).alias("_found"))


def without_repeated_runs(
    docs: DataFrame, least: int = 2, doc_id: str = "doc_id", text: str = "text", removed: str = "n_removed", single: bool = False
) -> DataFrame:
    """Delete runs of at least ``least`` lines that occur earlier, and add the number of deleted lines.

    With ``single``, a line that is not blank is a run by itself as well.
    Blank lines still go only with a longer run, since they part paragraphs.

    Earlier means a smaller id (null ids come last) or an earlier line of the
    same document. A document that repeats others in full becomes empty, a
    null text stays null, and repeated rows count as one document. All other
    columns stay; one named like ``removed`` is replaced.
    """
    lines = F.split(text, "\n", -1)
    keyed = docs.withColumns({"_id": F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)), "_content": F.xxhash64(text)})
    later = _doubled(_runs(keyed, _ranks(lines, least)), least)
    if single and least > 1:
        alone = F.transform(lines, lambda line: F.when(line.rlike(r"\S"), _rank(line)))
        later.append(_later(_intervals(_runs(keyed, alone)), 1))
    none = keyed.select(*OWNER, F.lit(0).alias("at"), F.lit(0).alias("end")).limit(0)
    found = saved(_joined_runs(reduce(DataFrame.unionByName, later, none)), "line-runs")
    covered = F.flatten(F.transform("_found", lambda run: F.sequence(run["at"], run["end"] - 1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    remaining = F.expr("array_join(transform(_kept, i -> _lines[i]), '\n')")
    return (
        keyed.drop(removed)
        .join(found.hint("merge"), [*OWNER], "left")  # the same plan at every size
        .withColumn("_lines", F.when(F.col("_found").isNotNull(), lines))
        .withColumn("_kept", F.when(F.col("_found").isNotNull(), kept))
        .withColumn(removed, F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)))
        .withColumn(text, F.when(F.col("_found").isNotNull(), remaining).otherwise(F.col(text)))
        .select(*[F.col(f"`{c}`") for c in docs.columns if c != removed], removed)
    )
