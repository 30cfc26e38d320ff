"""Message rules as Spark predicates on the event description."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotlog.profile import MESSAGE_RULES, RULE_GROUPS, MessageRule


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rule_predicate(description: Column | str, rule: MessageRule) -> Column:
    """True when the description matches ``rule``; null descriptions give false."""
    d = _as_col(description)
    if rule.op == "equals":
        test = d == F.lit(rule.pattern)
    elif rule.op == "ilike":
        test = d.ilike(rule.pattern)
    else:
        raise ValueError(f"unknown rule operator {rule.op!r}")
    return F.coalesce(test, F.lit(False))


def like_to_regex(pattern: str) -> str:
    """A Java regex (for ``rlike``'s find semantics) equal to a SQL LIKE pattern.

    ``%`` is any run of characters, ``_`` any one character, and ``\\``
    escapes the next one; everything else is literal. Leading and trailing
    ``%`` are dropped instead of anchoring, so prefix and substring patterns
    stop at the first possible match.
    """
    body, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            i += 1
            ch = pattern[i]
            body.append(ch if ch.isalnum() or not ch.isascii() else "\\" + ch)
        elif ch == "%":
            body.append(".*")
        elif ch == "_":
            body.append(".")
        else:
            body.append(ch if ch.isalnum() or not ch.isascii() or ch == " " else "\\" + ch)
        i += 1
    head = not (body and body[0] == ".*")
    tail = not (body and body[-1] == ".*")
    while body and body[0] == ".*":
        body.pop(0)
    while body and body[-1] == ".*":
        body.pop()
    return ("^" if head else "") + "".join(body) + ("$" if tail else "")


def likes_to_regex(patterns: list[str]) -> str:
    """One Java regex (find semantics) true when any of the LIKE ``patterns`` matches.

    Prefix patterns (``abc%``) and exact ones share a single anchored
    alternation, so they cost one attempt at the start of the text;
    substring patterns (``%abc%``) and the rest are separate alternatives.
    """
    anchored, floating = [], []
    for p in patterns:
        core = p.strip("%")
        if "%" in core or "_" in core or "\\" in core:
            floating.append(f"(?:{like_to_regex(p)})")
            continue
        literal = like_to_regex(core)[1:-1]
        head, tail = p.startswith("%"), p.endswith("%")
        if head and tail:
            floating.append(literal)
        elif head:
            floating.append(literal + "$")
        else:
            anchored.append(literal if tail else literal + "$")
    parts = (["^(?:" + "|".join(anchored) + ")"] if anchored else []) + floating
    return "(?s)" + "|".join(parts)


def any_rule(description: Column | str, rules: tuple[MessageRule, ...] = MESSAGE_RULES) -> Column:
    """True when at least one rule matches (a row is kept once however many match).

    Built for the hot path: equality rules become one set lookup, and all
    ILIKE rules one regex over the description lowered once — the same test
    as ``lower(description) LIKE lower(pattern)`` for each rule.
    """
    d = _as_col(description)
    exact = [r.pattern for r in rules if r.op == "equals"]
    likes = [r.pattern.lower() for r in rules if r.op == "ilike"]
    unknown = [r for r in rules if r.op not in ("equals", "ilike")]
    if unknown:
        raise ValueError(f"unknown rule operator {unknown[0].op!r}")
    tests = []
    if exact:
        tests.append(d.isin(exact))
    if likes:
        tests.append(F.lower(d).rlike(likes_to_regex(likes)))
    if not tests:
        return F.lit(False)
    return F.coalesce(reduce(or_, tests), F.lit(False))


def group_predicate(description: Column | str, group: str, rules: tuple[MessageRule, ...] = MESSAGE_RULES) -> Column:
    """True when a rule of ``group`` matches."""
    return any_rule(description, tuple(r for r in rules if r.group == group))


def rule_group(description: Column | str, rules: tuple[MessageRule, ...] = MESSAGE_RULES) -> Column:
    """The group of the rules a description matches, or null.

    Groups are tested in their natural order; for the default rules no text
    matches two groups.
    """
    expr = None
    for group in RULE_GROUPS:
        pred = group_predicate(description, group, rules)
        expr = F.when(pred, F.lit(group)) if expr is None else expr.when(pred, F.lit(group))
    return expr.otherwise(F.lit(None).cast("string"))


def is_marker(description: Column | str, marker: str) -> Column:
    """Exact, case- and accent-sensitive comparison with a session marker."""
    return F.coalesce(_as_col(description) == F.lit(marker), F.lit(False))
