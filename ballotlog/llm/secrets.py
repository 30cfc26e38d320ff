"""Finding secrets in text, with SQL functions alone.

Fixed patterns find assignments, access keys and long hexadecimal strings.
Other long strings are found by how random they look: each one's encoding is
inferred, and three tests compare it with random data in that encoding. A
false discovery rate is controlled over the strings of a document when some
are dismissed as ordinary text, so few real secrets go with them.

Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keyword, separator and value; the value counts from 12 characters on.
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run that is long enough is always matched whole, so the least length can stand in the pattern.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
STRING = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = "assign", "access", "hex", "random"
SPAN = "array<struct<start:int,kind:int,end:int>>"
FOUND = "array<struct<start:int,kind:int,end:int,found:string>>"

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = {
    "^[0-9a-fA-F-]+$": "0123456789abcdef",
    "^[A-Z2-7]+=*$": LOWER.upper() + "234567",
    "^[a-z0-9]+$": LOWER + DIGITS,
    "": LOWER.upper() + LOWER + DIGITS + "+/",
}
CELLS = 8
BLOCK = 256
DISMISSED_SECRETS = 0.01


def _let(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(values: Column) -> Column:
    """``values`` in arrays of up to ``BLOCK``, so that results which grow step by step stay short."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
    return F.when(F.size(values) > 0, F.transform(numbers, lambda b: F.slice(values, b * BLOCK + 1, BLOCK))).otherwise(F.array())


def _spans(text: Column, pattern: str, kind: str, value: int = 0, least: int = 0) -> Column:
    """Matches from left to right (``found``), without those whose group ``value`` is shorter than ``least``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value)) if value else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), values.alias("value"))

    def span(start: Column, end: Column, found: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), found.alias("found"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        held = F.length(part["value"]) >= least
        spans = F.when(held, F.concat(done["spans"], F.array(span(start, end, part["found"])))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(FOUND)
    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def placed(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: F.concat(done, F.array(F.element_at(done, -1) + block["at"])))
        moved = F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), lambda block, at: F.transform(block["spans"], lambda s: span(s["start"] + at, s["end"] + at, s["found"])))
        return F.flatten(moved)

    measured = _let(parts, lambda x: F.transform(_blocks(x), lambda block: F.aggregate(block, first, step)))
    return F.when(F.regexp(text, F.lit(pattern)), _let(measured, placed)).otherwise(none)


def _bare(spans: Column) -> Column:
    """Spans without the text found."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, by a logistic approximation."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """How well ``token`` agrees with random characters of its inferred encoding: a p-value.

    The smallest of three is taken, times three: chi-squared uniformity over
    eight equal cells of the alphabet, number of runs above and below its
    middle, and serial correlation of neighbours.
    """
    plain = F.translate(F.rtrim(token, F.lit("=")), "-_", "+/")
    alphabet = reduce(lambda rest, x: F.when(F.regexp(token, F.lit(x[0])), x[1]).otherwise(rest), reversed(ALPHABETS.items()), F.lit(""))
    lowered = F.when(F.regexp(token, F.lit("^[0-9a-fA-F-]+$")), F.lower(F.translate(token, "-", ""))).otherwise(plain)

    def places(x: Column) -> Column:
        return F.transform(F.split(x["token"], ""), lambda c: (F.instr(x["alphabet"], c) - 0.5) / F.length(x["alphabet"]))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def tests(u: Column) -> Column:
        n = F.size(u).cast("double")
        cells = F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda b: F.size(F.filter(u, lambda x: F.floor(x * CELLS) == b)))
        squares = total(F.transform(cells, lambda c: (c - n / CELLS) * (c - n / CELLS))) * CELLS / n
        df = CELLS - 1
        uniform = _tail((F.pow(squares / df, 1 / 3) - (1 - 2 / (9 * df))) / (2 / (9 * df)) ** 0.5)

        high = F.size(F.filter(u, lambda x: x > 0.5)).cast("double")
        pairs = F.zip_with(F.slice(u, F.lit(1), F.size(u) - 1), F.slice(u, F.lit(2), F.size(u) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] > 0.5) != (p["b"] > 0.5)))
        expected = 2 * high * (n - high) / n + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
        order = 2 * _tail(F.abs(runs - expected) / spread)

        variance = F.greatest(total(F.transform(u, lambda x: (x - 0.5) * (x - 0.5))), F.lit(1e-9))
        serial = 2 * _tail(F.abs(total(F.transform(pairs, lambda p: (p["a"] - 0.5) * (p["b"] - 0.5)))) / variance * F.sqrt(n))
        return F.least(F.lit(1.0), 3 * F.least(uniform, F.when((high > 0) & (high < n), order).otherwise(0.0), serial))

    return _let(F.struct(lowered.alias("token"), alphabet.alias("alphabet")), lambda x: _let(places(x), tests))


def _random_spans(text: Column, known: Column) -> Column:
    """Strings that none of the sorted spans ``known`` meets and that cannot be told from random data.

    A p-value is divided by its string's share of the length, since tests on
    longer strings are surer, before the step-up rule of Benjamini and
    Hochberg picks those to dismiss.
    """
    def meets(x: Column, y: Column) -> Column:
        return (x["start"] < y["end"]) & (y["start"] < x["end"])

    def around(block: Column) -> Column:
        ends = F.array_max(F.transform(block, lambda k: k["end"]))
        return F.struct(F.get(block, F.lit(0))["start"].alias("start"), ends.alias("end"), block.alias("spans"))

    def uncovered(blocks: Column) -> Column:
        return F.filter(_spans(text, STRING, "random"), lambda s: ~F.exists(blocks, lambda b: meets(b, s) & F.exists(b["spans"], lambda k: meets(k, s))))

    def weigh(found: Column) -> Column:
        mean = F.aggregate(found, F.lit(0.0), lambda a, s: a + s["end"] - s["start"]) / F.size(found)
        return _let(mean, lambda mean: F.transform(found, lambda s: F.struct((randomness(s["found"]) * mean / (s["end"] - s["start"])).alias("p"), s.alias("span"))))

    def undismissed(tested: Column) -> Column:
        ranked = F.array_sort(F.transform(tested, lambda t: t["p"]))
        limit = F.array_max(F.filter(ranked, lambda p, i: p <= DISMISSED_SECRETS * (i + 1) / F.size(tested)))
        return _let(F.coalesce(limit, F.lit(-1.0)), lambda most: F.transform(F.filter(tested, lambda t: t["p"] > most), lambda t: t["span"]))

    strings = _let(F.transform(_blocks(known), around), uncovered)
    return _let(strings, lambda found: F.when(F.size(found) > 0, _bare(_let(weigh(found), undismissed))).otherwise(F.array().cast(SPAN)))


def with_secrets(docs: DataFrame, text: str = "text", base: str = "base", spans: str = "spans") -> DataFrame:
    """Add ``base``, the spans of the fixed patterns, and ``spans``, those and the random-looking strings.

    Both are arrays of (start, kind, end), sorted, with ``kind`` an index of
    ``KINDS``. Null and empty texts have none. Existing columns of these
    names are replaced.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    fixed = F.concat(_spans(content, ASSIGNMENT, "assign", 1, 12), _spans(content, ACCESS_KEY, "access"), _spans(content, HEX, "hex"))
    found = docs.withColumn(base, F.array_sort(_bare(fixed)))
    return found.withColumn(spans, F.array_sort(F.concat(base, _random_spans(content, F.col(base)))))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans give one mask."""

    def hide(done: Column, span: Column, part: Column) -> Column:
        start, end = span["start"] - part["at"], span["end"] - part["at"]
        before = F.substring(part["text"], done["at"] + 1, F.greatest(start - done["at"], F.lit(0)))
        hidden = F.concat(done["text"], before, F.when(start >= done["at"], mask).otherwise(""))
        return F.struct(F.greatest(done["at"], end).alias("at"), hidden.alias("text"))

    def step(done: Column, block: Column) -> Column:
        end = F.greatest(done["at"], F.array_max(F.transform(block, lambda s: s["end"])))
        part = F.struct(done["at"].alias("at"), F.substring(text, done["at"] + 1, end - done["at"]).alias("text"))
        none = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        hidden = _let(part, lambda part: F.aggregate(block, none, lambda x, span: hide(x, span, part), lambda x: x["text"]))
        return F.struct(end.alias("at"), F.concat(done["parts"], F.array(hidden)).alias("parts"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(_blocks(spans), first, step, lambda x: F.concat(F.array_join(x["parts"], ""), F.substring(text, x["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
