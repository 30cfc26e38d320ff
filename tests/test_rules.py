"""Hot-path predicates: the combined rule test and the event-time parser against plain versions."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from ballotlog.functions.rules import any_rule, likes_to_regex, rule_predicate
from ballotlog.functions.timestamps import parse_event_time, readable_on_real_date
from ballotlog.operators.events import isolate, on_dates
from ballotlog.profile import ACCEPTED_DATES, MESSAGE_RULES, MessageRule

# Made-up messages around the rule texts: case changes, accents, prefixes
# inside other text, line breaks, regex metacharacters and empty values.
TEXTS = [
    "Zona Eleitoral: 0123",
    "ZONA ELEITORAL",
    "zona eleitora",
    "A Zona Eleitoral",
    "SEÇÃO ELEITORAL 45",
    "Seção\nEleitoral",
    "Município 12345",
    "Urna pronta para receber votos",
    "Urna pronta para receber vot",
    "Voto confirmado para [Presidente]",
    "Aguardando digitação do identificador do eleitor",
    "aguardando digitação do identificador do eleitor",
    "Capturada a DIGITAL do eleitor",
    "digitalizado",
    "Tipo de habilitação do eleitor [biométrica]",
    "Tipo de habilitação do eleitor [biométricA] ok",
    "Tipo de habilitação do eleitor b",
    "Solicita digital. Tentativa 2",
    "Solicitação de dado pessoal do eleitor para habilitação manual",
    "O voto do eleitor foi computado ",
    "",
    None,
    ".*",
    "line one\ndigital",
]


def _frame(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, msg string")


def test_any_rule_equals_rules_one_by_one(spark):
    df = _frame(spark)
    one_by_one = F.greatest(*[rule_predicate("msg", r) for r in MESSAGE_RULES])
    rows = df.select("id", any_rule("msg").alias("fast"), one_by_one.alias("slow")).collect()
    assert [r.id for r in rows if r.fast != r.slow] == []
    assert any(r.fast for r in rows) and not all(r.fast for r in rows)


def test_like_patterns_with_inner_wildcards(spark):
    rules = tuple(
        MessageRule(i, "g", "ilike", p)
        for i, p in enumerate(["%", "a_b%", "%computado", "zona%eleitoral", "100\\%%", "[x]%", ""], 1)
    )
    texts = ["acb", "ab", "O voto foi COMPUTADO", "zona x eleitoral", "100% certo", "1000", "[x] y", "", None, "x"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, msg string")
    for rule in rules:
        fast = any_rule("msg", (rule,))
        got = df.select("id", fast.alias("fast"), rule_predicate("msg", rule).alias("slow")).collect()
        assert [r.id for r in got if r.fast != r.slow] == [], rule.pattern


def test_prefix_rules_share_one_anchored_group():
    regex = likes_to_regex(["abc%", "de%", "%fg%"])
    assert regex == "(?s)^(?:abc|de)|fg"


def _python_time(text):
    """Brute-force reading of a log time with the standard library."""
    if text is None or not re.fullmatch(r"(?:\d{2}/\d{2}/\d{4}|\d{4}-\d{2}-\d{2}) \d{2}:\d{2}:\d{2}", text, re.ASCII):
        return None
    layout = "%d/%m/%Y %H:%M:%S" if text[2] == "/" else "%Y-%m-%d %H:%M:%S"
    try:
        return dt.datetime.strptime(text, layout)
    except ValueError:
        return None


def test_event_time_equals_python_parsing(spark):
    # Made-up times: valid ones, impossible dates and times, other layouts,
    # signs, padding, non-ASCII digits, empty and null.
    texts = [
        "27/10/2024 08:00:00", "2024-10-27 08:00:00", "30/02/2024 08:00:00", "29/02/2024 23:59:59",
        "29/02/2023 23:59:59", "2024-10-27 24:00:00", "2024-10-27 08:60:00", "2024-10-27 08:00:60",
        "27/10/2024 08:00:00 ", " 27/10/2024 08:00:00", "2024-10-27T08:00:00", "2024-10-27 08:00:00.5",
        "27/13/2024 08:00:00", "00/10/2024 08:00:00", "27/10/+024 08:00:00", "+024-10-27 08:00:00",
        "2024-1--27 08:00:00", "2024-10-27 08:00:0٣", "27-10-2024 08:00:00", "2024/10/27 08:00:00",
        "31/12/9999 23:59:59", "2024-10-27", "", None,
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r.id: r.ts for r in df.select("id", parse_event_time("t").alias("ts")).collect()}
    assert {i: _python_time(t) for i, t in enumerate(texts)} == got


def test_isolate_keeps_readable_times_on_accepted_dates(spark):
    # Made-up log rows: readable and unreadable times on accepted and other
    # dates, each with a message that matches a rule and one that does not.
    times = [
        "27/10/2024 08:00:00", "2024-10-27 08:00:00", "28/10/2024 00:10:00", "2024-11-30 23:59:59",
        "27/10/2024 24:00:00", "2024-10-27 08:60:00", "27/10/2024 08:00", "2024-10-27T08:00:00",
        "27/10/2024 08:00:00 ", "26/10/2024 08:00:00", "2024-10-29 08:00:00", "2024-10-2708:00:00", "", None,
    ]
    messages = ["O voto do eleitor foi computado", "Outra mensagem"]
    rows = [
        (t, "INFO", "1", "VOTA", m, str(i), "/data/2_SP/o00407-7107000530082_new.csv")
        for i, (t, m) in enumerate((t, m) for t in times for m in messages)
    ]
    raw = spark.createDataFrame(rows, "column0 string, column1 string, column2 string, column3 string, column4 string, column5 string, filename string")
    got = sorted(int(r.event_id) for r in isolate(raw).collect())
    accepted = {dt.date.fromisoformat(d) for d in ACCEPTED_DATES}
    expected = sorted(
        int(r[5]) for r in rows if r[4] == messages[0] and _python_time(r[0]) is not None and _python_time(r[0]).date() in accepted
    )
    assert got == expected
    assert len(expected) == 4


def test_on_dates_keeps_listed_dates_and_drops_nulls(spark):
    # Made-up dates: two accepted, one other and a null.
    days = [dt.date(2024, 10, 27), dt.date(2024, 11, 30), dt.date(2024, 10, 29), None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id int, event_date date")
    assert sorted(r.id for r in on_dates(df, ACCEPTED_DATES).collect()) == [0, 1]
    assert sorted(r.id for r in on_dates(df, ("2024-10-29",)).collect()) == [2]


def test_readable_test_equals_parsing_on_real_dates(spark):
    # Made-up times on real dates in both layouts: every hour up to 29 and
    # minutes and seconds around their limits, plus malformed clocks.
    dates = ["27/10/2024", "2024-10-27", "29/02/2024", "2024-02-29"]
    fields = ["00", "01", "30", "58", "59", "60", "61", "99"]
    texts = [f"{d} {h:02d}:{m}:{sec}" for d in dates for h in range(30) for m in fields for sec in fields]
    texts += [f"{d}{tail}" for d in dates for tail in (" 8:00:00", " 08:00", " 08:00:00 ", "T08:00:00", " 08-00-00", " ab:cd:ef", "")]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", readable_on_real_date("t").alias("fast"), parse_event_time("t").isNotNull().alias("slow")).collect()
    assert [r.t for r in rows if r.fast != r.slow] == []
    assert 0 < sum(r.fast for r in rows) < len(rows)
