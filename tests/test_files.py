"""Encoding, transcoding, archive unpacking and ingest against brute-force Python readings."""

from __future__ import annotations

import csv
import io
import zipfile
from collections import Counter
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from ballotlog.plans import jobs
from ballotlog.plans.deliveries import ingest_archives, list_files, read_ingested
from ballotlog.session import fresh_folder
from ballotlog.sources import archives as ar
from ballotlog.sources import files as fl

CODECS = {"UTF-8-SIG": "utf-8-sig", "UTF-16": "utf-16", "UTF-8": "utf-8", "ISO-8859-1": "latin-1"}


def detect(b: bytes) -> str:
    if b.startswith(b"\xef\xbb\xbf"):
        return "UTF-8-SIG"
    if b.startswith(b"\xff\xfe") or b.startswith(b"\xfe\xff"):
        return "UTF-16"
    try:
        b.decode("utf-8")
        return "UTF-8"
    except UnicodeDecodeError:
        return "ISO-8859-1"


def decode(b: bytes) -> str:
    text = b.decode(CODECS[detect(b)], errors="ignore")
    return text.replace("\r\n", "\n").replace("\r", "\n")


def pending(path: str) -> bool:
    name = path.replace("\\", "/").rsplit("/", 1)[-1]
    return name.endswith(".csv") and not name.endswith("_new.csv")


def target(path: str) -> str:
    folder, name = path.rsplit("/", 1)
    return f"{folder}/{name.split('.', 1)[0]}_new.csv"


@pytest.mark.parametrize("folder", ["tiny", "odd", "small"])
def test_transcode_matches_python_codecs(spark, request, folder):
    root = request.getfixturevalue(folder)
    files = pd.read_parquet(Path(root) / "log_files.parquet")
    expected = {
        p: (target(p), detect(bytes(c)), decode(bytes(c))) for p, c in zip(files.path, files.content) if pending(p)
    }
    got = {r.path: (r.target_path, r.encoding, r.text) for r in fl.transcode(spark.read.parquet(f"{root}/log_files.parquet")).collect()}
    assert got == expected
    assert all("\r" not in t for _, _, t in got.values())
    paths = set(files.path)
    done = {r.path: r.done for r in jobs.pending_files(spark, root).collect()}
    assert done == {p: target(p) in paths for p in expected}
    summary = {r.encoding: (r.file_count, r.byte_count) for r in jobs.encoding_summary(spark, root).collect()}
    exp_summary = {}
    for p, c, n in zip(files.path, files.content, files.length):
        if pending(p):
            e = detect(bytes(c))
            fc, bc = exp_summary.get(e, (0, 0))
            exp_summary[e] = (fc + 1, bc + int(n))
    assert summary == exp_summary


def test_encoding_cases(spark):
    # Made-up byte strings, one per encoding rule.
    cases = [
        (bytes.fromhex("53 65 C3 A7 C3 A3 6F"), "UTF-8", "Seção"),
        (bytes.fromhex("53 65 E7 E3 6F"), "ISO-8859-1", "Seção"),
        (bytes.fromhex("EF BB BF 61"), "UTF-8-SIG", "a"),
        (bytes.fromhex("FF FE 61 00"), "UTF-16", "a"),
        (bytes.fromhex("61 0D 0A 62 0D 63"), "UTF-8", "a\nb\nc"),
        (bytes.fromhex("EF BB BF 61 FF 62"), "UTF-8-SIG", "ab"),
        (b"", "UTF-8", ""),
    ]
    df = spark.createDataFrame(
        [(f"/d/2_SP/f{i}.csv", b) for i, (b, _, _) in enumerate(cases)], "path string, content binary"
    )
    got = {r.path: (r.encoding, r.text) for r in fl.transcode(df).collect()}
    assert got == {f"/d/2_SP/f{i}.csv": (e, t) for i, (_, e, t) in enumerate(cases)}


def test_write_texts_resumes_and_reports(spark, tmp_path):
    df = spark.createDataFrame(
        [("/d/2_SP/a.csv", "/d/2_SP/a_new.csv", "UTF-8", "x\ty"), ("/d/2_SP/b.csv", "/d/2_SP/b_new.csv", "UTF-8", "ç")],
        "path string, target_path string, encoding string, text string",
    )
    first = {r.path: r.status for r in fl.write_texts(df, str(tmp_path)).collect()}
    assert first == {"/d/2_SP/a.csv": "written", "/d/2_SP/b.csv": "written"}
    assert (tmp_path / "d/2_SP/b_new.csv").read_text(encoding="utf-8") == "ç"
    again = {r.path: r.status for r in fl.write_texts(df, str(tmp_path)).collect()}
    assert again == {"/d/2_SP/a.csv": "skipped", "/d/2_SP/b.csv": "skipped"}


def expected_unpack(root: str, rounds=(2,)):
    archives = pd.read_parquet(Path(root) / "state_archives.parquet")
    logs, errors = {}, set()
    from ballotlog.profile import STATES

    wanted = {f"{r}_{uf}.zip" for r in rounds for uf in STATES}
    for path, content in zip(archives.path, archives.content):
        if path.rsplit("/", 1)[-1] not in wanted:
            continue
        try:
            outer = zipfile.ZipFile(io.BytesIO(bytes(content)))
            infos = outer.infolist()
        except Exception:
            errors.add((path, None))
            continue
        members = {}
        for info in infos:
            base = info.filename.replace("\\", "/").rsplit("/", 1)[-1]
            if base.endswith(".jez") and not info.is_dir():
                members[base] = info
        for base, info in members.items():
            try:
                data = zipfile.ZipFile(io.BytesIO(outer.read(info))).read("logd.dat")
                logs[(path, base[:-7])] = data
            except Exception:
                errors.add((path, base))
    return logs, errors


@pytest.mark.parametrize("folder", ["tiny", "odd", "small"])
def test_unpack_matches_zipfile(spark, request, folder):
    root = request.getfixturevalue(folder)
    logs, errors = expected_unpack(root)
    got = jobs.unpack_state_archives(spark, root).collect()
    assert {(r.archive, r.stem): bytes(r.content) for r in got if r.error is None} == logs
    assert all(r.content is None for r in got if r.error is not None)
    report = jobs.archive_error_report(spark, root).collect()
    assert {(r.archive, r.member) for r in report} == errors
    assert all(r.error for r in report)


def records_of(logs: dict[tuple[str, str], bytes], uf_of) -> Counter:
    out = Counter()
    for (archive, stem), data in logs.items():
        text = decode(data)
        if text.endswith("\n"):
            text = text[:-1]
        for line in text.split("\n"):
            rows = list(csv.reader([line], delimiter="\t")) if line else []
            if rows and len(rows[0]) == 6:
                out[tuple(rows[0]) + (f"{uf_of(archive)}/{stem}_new.csv",)] += 1
    return out


@pytest.mark.parametrize("folder", ["tiny", "small"])
def test_ingest_matches_brute_force_and_resumes(spark, request, folder):
    root = request.getfixturevalue(folder)
    logs, _ = expected_unpack(root)
    expected = records_of(logs, lambda a: a.rsplit("/", 1)[-1][:-4])
    table = fresh_folder(spark, "ingest-test")
    files = spark.read.parquet(f"{root}/state_archives.parquet")
    first = Counter(tuple(r) for r in ingest_archives(spark, files, table).collect())
    assert first == expected
    again = Counter(tuple(r) for r in ingest_archives(spark, files, table).collect())
    assert again == expected
    # A run that stopped after writing records but before its manifest entry.
    stopped = spark.read.parquet(f"{table}/data").drop("run_id")
    stopped.write.partitionBy("archive_id").parquet(f"{table}/data/run_id=stopped")
    assert Counter(tuple(r) for r in read_ingested(spark, table).collect()) == expected


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_nested_archive_cases(spark):
    # Made-up archives: a good machine archive, one without the log, a
    # truncated one, a 7z one, a repeated name and ignored members.
    log = "27/10/2024 08:00:00\tINFO\t1\tVOTA\tZona Eleitoral: 0002\tAB\n".encode("latin-1")
    good = _zip({"logd.dat": log, "sig.vsc": b"s"})
    outer = _zip(
        {
            "o1000100020003-log.jez": good,
            "sub/o1000100020005-log.jez": _zip({"other.dat": b"x"}),
            "o1000100020006-log.jez": good[:20],
            "o1000100020004-log.jez": b"7z\xbc\xaf\x27\x1c" + b"\x00" * 30,
            "o1000100020007.logjez": good,
            "notes.txt": b"n",
            "deep/o1000100020008-log.jez": _zip({"logd.dat": b"first"}),
            "o1000100020008-log.jez": _zip({"logd.dat": b"second"}),
        }
    )
    files = spark.createDataFrame(
        [("/in/2_SP.zip", outer), ("/in/2_MG.zip", b"not a zip"), ("/in/1_SP.zip", outer), ("/in/list.txt", b"")],
        "path string, content binary",
    )
    rows = ar.unpack_members(ar.select_archives(files)).collect()
    by_stem = {(r.archive, r.stem): r for r in rows}
    assert bytes(by_stem[("/in/2_SP.zip", "o1000100020003-")].content) == log
    assert bytes(by_stem[("/in/2_SP.zip", "o1000100020008-")].content) == b"second"
    for stem in ("o1000100020005-", "o1000100020006-", "o1000100020004-"):
        assert by_stem[("/in/2_SP.zip", stem)].error
    assert by_stem[("/in/2_MG.zip", None)].error
    assert len(rows) == 6
    recs = ar.log_records(ar.unpack(ar.select_archives(files))).collect()
    assert [tuple(r) for r in recs] == [
        ("27/10/2024 08:00:00", "INFO", "1", "VOTA", "Zona Eleitoral: 0002", "AB", "2_SP/o1000100020003-_new.csv")
    ]


def test_path_based_unpack_equals_content_based(spark, small, tmp_path):
    archives = pd.read_parquet(Path(small) / "state_archives.parquet")
    for path, content in zip(archives.path, archives.content):
        target = tmp_path / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(content))
    listed = ar.scan_archives(spark, str(tmp_path), with_content=False)
    by_path = ar.unpack_archive_files(listed).collect()
    by_bytes = ar.unpack_members(ar.scan_archives(spark, str(tmp_path))).collect()

    def key(r):
        return (r.archive, r.member, r.stem, None if r.content is None else bytes(r.content), r.error is None)

    assert sorted(map(key, by_path), key=str) == sorted(map(key, by_bytes), key=str)
    assert len(by_path) > 0
    assert ar.scan_archives(spark, str(tmp_path / "missing")).count() == 0


def test_boundary_events_keep_markers_with_vote_ids(spark, tiny):
    from ballotlog.operators import sessions as ss
    from ballotlog.profile import END_MARKER, START_MARKER

    numbered = ss.assign_vote_ids(spark.read.parquet(f"{tiny}/isolated_events.parquet"))
    markers = ss.boundary_events(numbered)
    assert markers.columns[-1] == "vote_id"
    assert {r.event_description for r in markers.select("event_description").distinct().collect()} <= {START_MARKER, END_MARKER}
    assert markers.count() == numbered.filter(numbered.event_description.isin(START_MARKER, END_MARKER)).count()


def test_a_repaired_archive_gives_its_rows_once(spark):
    line = "27/10/2024 08:00:00\tINFO\t1\tVOTA\tmessage\tAB"
    whole = _zip({"o00001000100010001-log.jez": _zip({"logd.dat": (line + "\n").encode("latin-1")})})
    table = fresh_folder(spark, "repaired-archive")

    def ingest(content: bytes, day: int) -> int:
        fields = "path string, modificationTime timestamp_ntz, length long, content binary"
        row = ("/in/2_SP.zip", datetime(2024, 10, day), len(content), content)
        return ingest_archives(spark, spark.createDataFrame([row], fields), table).count()

    assert [ingest(whole[:40], 1), ingest(whole, 2), ingest(whole, 2)] == [0, 1, 1]


def test_conversion_resumes_and_reads_nothing_twice(spark, tmp_path):
    logs = tmp_path / "logs" / "2_SP"
    logs.mkdir(parents=True)
    for name, content in {"a.csv": "é\r\n".encode("latin-1"), "b.csv": b"b", "c_new.csv": b"c"}.items():
        (logs / name).write_bytes(content)
    target = str(tmp_path / "target")

    def run():
        return {r.path.rsplit("/", 1)[-1]: r.text for r in fl.convert(spark, list_files(spark, str(tmp_path / "logs")), target).collect()}

    assert run() == {"a.csv": "é\n", "b.csv": "b"}
    written = sorted(Path(target, "files").rglob("*_new.csv"))
    assert [p.name for p in written] == ["a_new.csv", "b_new.csv"] and written[0].read_text("utf-8") == "é\n"
    # An original that changed shows whether it is read again.
    (logs / "a.csv").write_bytes(b"changed")
    (logs / "d.csv").write_bytes(b"d")
    assert run() == {"a.csv": "é\n", "b.csv": "b", "d.csv": "d"}
    stored = set(Path(target).rglob("*"))
    run()
    assert set(Path(target).rglob("*")) == stored
