"""The composed runs: consolidated log to isolated events to the zone ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotlog.operators.events import isolate
from ballotlog.operators.sessions import slowest_zones
from ballotlog.profile import DEFAULT_PROFILE, LogProfile
from ballotlog.schema import ISOLATED_EVENTS
from ballotlog.sources.tables import read_partitioned, write_partitioned


def isolate_and_store(raw: DataFrame, path: str, profile: LogProfile = DEFAULT_PROFILE) -> DataFrame:
    """Isolate events from a raw log, write them partitioned by state and date, and read them back."""
    write_partitioned(isolate(raw, profile), path, ["uf", "event_date"])
    return read_partitioned(raw.sparkSession, path, ISOLATED_EVENTS)


def rank_zones(
    spark: SparkSession,
    raw: DataFrame,
    stage_path: str,
    k: int = 10,
    grain: str = "zone",
    profile: LogProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """End to end: isolate, materialise the isolated events at ``stage_path``, then rank zones.

    Materialising cuts the lineage between the two stages, so a lost
    executor during ranking never recomputes the isolation.
    """
    events = isolate_and_store(raw, stage_path, profile)
    return slowest_zones(events, k=k, grain=grain, profile=profile)
