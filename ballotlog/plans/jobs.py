"""Runnable jobs: each binds the tables of a data folder to the operators.

Every job takes ``(spark, root)``, where ``root`` is a folder holding the
Parquet tables (``machine_logs``, ``isolated_events``, ``log_lines``,
``log_files``, ``state_archives``, ``resent_logs``), and returns a lazy
DataFrame. Jobs that must leave a table behind write it to a fresh folder
under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlog.operators import catalog as cat
from ballotlog.operators import clocks as ck
from ballotlog.operators import events as ev
from ballotlog.operators import metadata as md
from ballotlog.operators import pace as pc
from ballotlog.operators import quality as qa
from ballotlog.operators import sessions as ss
from ballotlog.operators import upsert as ups
from ballotlog.operators import votes as vt
from ballotlog.plans import deliveries as dl
from ballotlog.plans import vote_table as votes_kept
from ballotlog.plans.pipelines import isolate_and_store, rank_zones
from ballotlog.profile import DEFAULT_PROFILE, END_MARKER, START_MARKER
from ballotlog.session import arrow_batch_rows, fresh_folder
from ballotlog.schema import EVENT_TABLE, ISOLATED_EVENTS, RAW_LOG
from ballotlog.sources import archives as ar
from ballotlog.sources import buckets
from ballotlog.sources import files as fl
from ballotlog.sources import lines as ln
from ballotlog.streaming import isolate as st_iso
from ballotlog.streaming import stats as st_stats
from ballotlog.sources.tables import (
    append_rows,
    read_csv_table,
    read_table,
    write_csv_table,
)


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "machine_logs")


def _isolated(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "isolated_events")


# ---------------------------------------------------------------- ranking


def slowest_zones(spark: SparkSession, root: str) -> DataFrame:
    """Ten zones with the longest average time per vote, machines of a zone merged by vote number."""
    return ss.slowest_zones(_isolated(spark, root), k=10, grain="zone")


def slowest_zones_by_machine(spark: SparkSession, root: str) -> DataFrame:
    """Ten zones with the longest average time per vote, votes kept apart per machine log."""
    return ss.slowest_zones(_isolated(spark, root), k=10, grain="machine")


def rank_zones_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated raw log to stored isolated events to the ten slowest zones."""
    return rank_zones(spark, _logs(spark, root), fresh_folder(spark, "isolated_events"), k=10, grain="zone")


def zone_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average vote time and vote count of every zone (zone grain), without a top-k cut."""
    return ss.zone_stats(ss.vote_durations(_isolated(spark, root), grain="zone"))


def vote_durations(spark: SparkSession, root: str) -> DataFrame:
    """Every completed vote at zone grain."""
    return ss.vote_durations(_isolated(spark, root), grain="zone")


def vote_durations_by_machine(spark: SparkSession, root: str) -> DataFrame:
    """Every completed vote of every machine log."""
    return ss.vote_durations(_isolated(spark, root), grain="machine")


def assign_vote_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every isolated event with the number of its vote session."""
    return ss.assign_vote_ids(_isolated(spark, root))


def boundary_events(spark: SparkSession, root: str) -> DataFrame:
    """Start and end markers with their vote numbers; other events go before the numbering shuffles."""
    markers = F.col("event_description").isin(START_MARKER, END_MARKER)
    return ss.boundary_events(ss.assign_vote_ids(_isolated(spark, root).where(markers)))


# ---------------------------------------------------------------- events


def enrich_logs(spark: SparkSession, root: str) -> DataFrame:
    """Named, typed and located raw log rows."""
    return ev.enrich(_logs(spark, root))


def rule_matches(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows matching any of the sixteen message rules."""
    return ev.match_rules(_logs(spark, root), DEFAULT_PROFILE.rules)


def metadata_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with a metadata message (zone, section, city, place, round, model)."""
    return ev.match_group(_logs(spark, root), "metadata")


def ready_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows saying the machine is ready for votes."""
    return ev.match_group(_logs(spark, root), "ready")


def vote_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with one of the five steps of a vote."""
    return ev.match_group(_logs(spark, root), "vote")


def biometric_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows about fingerprints or manual authorisation."""
    return ev.match_group(_logs(spark, root), "biometric")


def isolate_events(spark: SparkSession, root: str) -> DataFrame:
    """Isolated events, written partitioned by state and date and read back."""
    return isolate_and_store(_logs(spark, root), fresh_folder(spark, "isolated_events"))


def count_records(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows of the consolidated log."""
    return _logs(spark, root).agg(F.count(F.lit(1)).alias("record_count"))


def timestamp_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose time cannot be read, written to a quarantine table and read back."""
    path = fresh_folder(spark, "unreadable_times")
    ev.unreadable_times(_logs(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- vote reports


def machine_day_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per machine log and day: ready time, first vote start, last vote end and events."""
    return vt.machine_day_bounds(_isolated(spark, root))


def late_closing_sections(spark: SparkSession, root: str) -> DataFrame:
    """Machine logs with events after midnight of an election day."""
    return vt.late_closing_sections(_isolated(spark, root))


def biometric_share_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: share of completed votes authorised by fingerprint, and manual authorisations."""
    return vt.biometric_share_by_zone(_isolated(spark, root))


def fingerprint_retries(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of fingerprint requests per completed vote."""
    return vt.fingerprint_retries(_isolated(spark, root))


def abandoned_votes_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: started votes and votes that never reached the end marker."""
    return vt.abandoned_votes_by_zone(_isolated(spark, root))


def repeat_election_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zones with votes on the second-round day: votes, machines and mean duration."""
    return vt.repeat_election_zones(_isolated(spark, root))


def machines_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """Machine logs and isolated events per zone and day."""
    return vt.machines_per_zone(_isolated(spark, root))


def zone_rank_within_state(spark: SparkSession, root: str) -> DataFrame:
    """Zones ranked within their state by average per-machine vote time."""
    return vt.zone_rank_within_state(_isolated(spark, root))


def slowest_machines(spark: SparkSession, root: str) -> DataFrame:
    """The ten machine logs with the longest average time per vote."""
    return ss.top_by(vt.machine_stats(_isolated(spark, root)), "avg_vote_seconds", ["uf", "filename"], 10)


def machine_vote_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per machine log and day: votes and mean, median, min and max vote time."""
    return vt.machine_vote_stats(_isolated(spark, root))


def state_vote_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per state: completed votes, machines with votes and average vote time."""
    return vt.state_vote_stats(_isolated(spark, root))


def hourly_vote_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Completed votes per state, day and hour of completion."""
    return vt.hourly_vote_throughput(_isolated(spark, root))


def voter_wait_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Idle time between consecutive completed votes per machine log and day."""
    return vt.voter_wait_gaps(_isolated(spark, root))


def vote_step_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: mean waiting, authorising and casting time of a vote."""
    return vt.vote_step_durations(_isolated(spark, root))


def daily_state_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Isolated events per state and day by rule group."""
    return vt.daily_state_event_counts(_isolated(spark, root))


def approx_vote_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: approximate median and 90th percentile of per-machine vote time."""
    return vt.approx_vote_quantiles(_isolated(spark, root))


# ---------------------------------------------------------------- catalogue and quality


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows matched by each of the sixteen rules."""
    return cat.rule_hit_counts(_logs(spark, root))


def unmatched_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message texts no rule matches, with row and file counts."""
    return cat.unmatched_messages(_logs(spark, root))


def message_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct message text with frequency, file count and rule group."""
    return cat.message_catalog(_logs(spark, root))


def approx_top_messages(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent message texts."""
    return cat.top_messages(_logs(spark, root), k=20)


def approx_distinct_machines(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct machine logs per state."""
    return cat.distinct_machines_per_state(_logs(spark, root))


def duplicate_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored more than once, with their number of copies."""
    return qa.duplicate_rows(_logs(spark, root))


def dedupe_logs(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated log without repeated rows, written and read back."""
    path = fresh_folder(spark, "deduplicated_logs")
    qa.dedupe(_logs(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stored file: rows, unreadable times, first and last event."""
    return qa.file_row_counts(_logs(spark, root))


def machine_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Per stored file: the zone, section, city, place, round and model its own messages state."""
    return md.machine_metadata(_logs(spark, root))


def path_metadata_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Stored files whose own zone, section or city messages disagree with their path."""
    return md.path_metadata_mismatch(_logs(spark, root))


def machine_model_vote_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average time per vote by machine model."""
    return md.machine_model_vote_stats(_logs(spark, root))


def upsert_resent_logs(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated log, stored in buckets of files, with re-sent files replaced."""
    table = fresh_folder(spark, "consolidated_logs")
    buckets.create(_logs(spark, root), table)
    buckets.upsert(read_table(spark, root, "resent_logs"), table)
    return buckets.read(spark, table)


def refresh_vote_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All votes of the consolidated log, stored at ``target``, by default a new folder, then refreshed by the re-sent logs."""
    target = target or fresh_folder(spark, "votes")
    votes_kept.store(_logs(spark, root), target)
    votes_kept.refresh(read_table(spark, root, "resent_logs"), target)
    return votes_kept.read(spark, target)


def zone_ranking_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every zone's mean vote time and place in the ranking, before and after re-sent logs replace the stored ones."""
    resent = read_table(spark, root, "resent_logs")
    folder = fresh_folder(spark, "isolated_events")
    ev.isolate(_logs(spark, root), keep_source_path=True).write.parquet(folder)
    before = spark.read.parquet(folder)
    kept = ups.without_files(before, ups.sent_files(resent), "source_path").drop("source_path")
    after = kept.unionByName(ev.isolate(resent))
    return ups.ranking_changes(*[ss.zone_stats(ss.vote_durations(events, grain="zone")) for events in (before, after)])


def resent_log_differences(spark: SparkSession, root: str) -> DataFrame:
    """Per re-sent file: the records that replacing the stored ones would lose, gain and keep."""
    return ups.file_differences(_logs(spark, root), read_table(spark, root, "resent_logs"))


def machine_silences(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of over 30 minutes of a voting day without any logged event."""
    return ck.machine_silences(_logs(spark, root))


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Isolated events exported as CSV with a header and read back with their schema."""
    path = fresh_folder(spark, "isolated_events_csv")
    write_csv_table(_isolated(spark, root), path)
    return read_csv_table(spark, path, ISOLATED_EVENTS)


# ---------------------------------------------------------------- text lines


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def consolidate_logs(spark: SparkSession, root: str) -> DataFrame:
    """Six-field records of all transcoded round-2 logs, written as CSV with a header and read back."""
    path = fresh_folder(spark, "consolidated_csv")
    write_csv_table(ln.consolidate(_lines(spark, root)), path)
    return read_csv_table(spark, path, RAW_LOG)


def clock_setbacks(spark: SparkSession, root: str) -> DataFrame:
    """Records whose time is earlier than that of the record before them in the same log."""
    return ck.clock_setbacks(ln.record_times(_lines(spark, root)))


def compare_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's votes and average vote time in the first and second election round."""
    return pc.compare_rounds(_lines(spark, root))


def load_event_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """State-folder CSV logs appended to a stored seven-column text table; rejected lines quarantined.

    Rows are added to ``table``, which is created if it is absent; by default
    it is a new one. Loading twice doubles the rows.
    """
    folder = fresh_folder(spark, "event_table")
    table = table or "events_" + folder.rsplit("-", 1)[-1]
    lines = _lines(spark, root)
    ln.rejected_lines(lines).write.parquet(f"{folder}/rejected")
    append_rows(spark, ln.event_rows(lines), table, f"{folder}/events", EVENT_TABLE)
    return spark.table(table)


def rejected_records(spark: SparkSession, root: str) -> DataFrame:
    """Lines of state-folder logs that are not six-field records, written to a quarantine table."""
    path = fresh_folder(spark, "rejected_lines")
    ln.rejected_lines(_lines(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def record_width_report(spark: SparkSession, root: str) -> DataFrame:
    """Per state-folder log: lines accepted and lines rejected."""
    return ln.record_width_report(_lines(spark, root))


# ---------------------------------------------------------------- raw files and archives


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_files")


def _archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_archives")


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw log files waiting for conversion, their target name and whether it exists."""
    return fl.pending_files(_files(spark, root))


def encoding_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pending files and bytes per detected encoding."""
    return fl.encoding_summary(_files(spark, root))


def transcode_logs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Pending raw logs decoded to UTF-8 and written as ``{name}_new.csv`` files below ``target``, by default a new folder.

    A later run with the same target converts only what is missing there.
    """
    return fl.convert(spark, _files(spark, root), target or fresh_folder(spark, "transcoded"))


def unpack_state_archives(spark: SparkSession, root: str) -> DataFrame:
    """Machine logs extracted from the round-2 state archives, one error row per unreadable archive or member.

    The unpacked members are staged in a fresh folder, with small Arrow
    batches since each row carries a machine archive, and read back.
    """
    staged = _unpacked_members(spark, root)
    return staged.select("round", "uf", "archive", "stem", "content", "error")


def archive_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Every state archive or machine archive that could not be unpacked."""
    return ar.archive_errors(_unpacked_members(spark, root))


def _unpacked_members(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_folder(spark, "unpacked_members")
    with arrow_batch_rows(spark, ar.ARCHIVE_BATCH_ROWS):
        ar.unpack_members(ar.select_archives(_archives(spark, root))).write.parquet(path)
    return spark.read.parquet(path)


def ingest_archives(spark: SparkSession, root: str) -> DataFrame:
    """State archives to the stored consolidated raw log."""
    return dl.ingest_archives(spark, _archives(spark, root), fresh_folder(spark, "ingested_logs"))


def rank_zones_from_archives(spark: SparkSession, root: str) -> DataFrame:
    """State archives to the consolidated log, to isolated events, to the ten slowest zones."""
    return dl.rank_zones_from_archives(spark, _archives(spark, root), fresh_folder(spark, "deliveries"))


def archive_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per state: what is left of its delivery at each step from archives to completed votes."""
    target = fresh_folder(spark, "deliveries")
    dl.load(spark, _archives(spark, root), target)
    return dl.load_report(spark, target)


# ---------------------------------------------------------------- streams


def stream_isolate_events(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated log read as a stream of files, isolated into an append-only table; returns the table."""
    folder = fresh_folder(spark, "stream_isolate")
    # A file stream takes a folder or a pattern; this one matches the table alone.
    raw = st_iso.read_raw_stream(spark, f"{root.rstrip('/')}/{{machine_logs}}.parquet")
    query = st_iso.start_isolation(raw, f"{folder}/table", f"{folder}/checkpoint", available_now=True)
    query.awaitTermination()
    return st_iso.read_isolated(spark, f"{folder}/table")


def stream_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-zone vote time kept up to date while isolated events stream in (machine grain)."""
    folder = fresh_folder(spark, "stream_zone_stats")
    events = st_stats.read_isolated_stream(spark, f"{root.rstrip('/')}/{{isolated_events}}.parquet")
    query = st_stats.start_zone_stats(events, f"{folder}/markers", f"{folder}/checkpoint", available_now=True)
    query.awaitTermination()
    return st_stats.zone_stats_from_table(spark, f"{folder}/markers")


def stream_hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events, vote starts and ends per state and hour from the consolidated log read as a stream."""
    folder = fresh_folder(spark, "stream_hourly_counts")
    raw = st_iso.read_raw_stream(spark, f"{root.rstrip('/')}/{{machine_logs}}.parquet")
    query = st_stats.start_hourly_counts(raw, f"{folder}/table", f"{folder}/checkpoint", available_now=True)
    query.awaitTermination()
    return st_stats.hourly_counts_from_table(spark, f"{folder}/table")


# ---------------------------------------------------------------- further reports


def first_vote_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per machine log and day: seconds from "ready for votes" to the first vote start."""
    return vt.first_vote_delay(_isolated(spark, root))


def vote_time_by_authorisation(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: mean vote time of fingerprint-authorised and manually authorised votes."""
    return vt.vote_time_by_authorisation(_isolated(spark, root))


def office_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """Per machine log, day and office: computed votes, confirmed choices and the gap between them."""
    return vt.office_confirmations(_isolated(spark, root))


def midnight_votes(spark: SparkSession, root: str) -> DataFrame:
    """Votes started before midnight and ended after it, with start day, times and duration."""
    return vt.midnight_votes(_isolated(spark, root))


def section_load_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per section log and day: completed votes per 15 minutes and their running total."""
    return vt.section_load_curve(_isolated(spark, root))


def zone_vote_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Completed votes longer than their zone's 99th percentile of per-machine vote time, to find stalled machines."""
    return vt.zone_vote_outliers(_isolated(spark, root))


def hourly_vote_time(spark: SparkSession, root: str) -> DataFrame:
    """Per state, day and hour of vote start: completed votes, mean and longest vote time."""
    return vt.hourly_vote_time(_isolated(spark, root))


def authorisation_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per machine model: votes, share authorised manually and fingerprint requests per vote."""
    return md.authorisation_by_model(_logs(spark, root))


def unmeasured_votes(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: computed votes, those that became measured votes, and why the others did not."""
    return pc.unmeasured_votes(_isolated(spark, root))


def queue_periods(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which a machine took one voter after another without a pause."""
    return pc.queue_periods(_isolated(spark, root))


def zone_slowness(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: time from identification to vote, against what fingerprint trouble alone explains."""
    return pc.zone_slowness(_isolated(spark, root))


def vote_patterns(spark: SparkSession, root: str) -> DataFrame:
    """The combinations of steps that votes go through, how common each is and how long it takes."""
    return pc.vote_patterns(_isolated(spark, root))
