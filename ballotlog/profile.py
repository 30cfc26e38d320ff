"""The fixed vocabulary of the voting-machine logs.

Every string here is data: it must match the machine log text exactly,
accents included. The operators take these values as defaults and accept
other values, so the same jobs work on any marker-delimited device log.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Marker that opens a vote session: the machine waits for the voter id.
START_MARKER = "Aguardando digitação do identificador do eleitor"
# Marker that closes a vote session: the vote was recorded.
END_MARKER = "O voto do eleitor foi computado"

# Voter-id typed by the poll worker, and voter authorised (vote step markers).
VOTER_ID_TYPED = "Identificador do eleitor digitado pelo mesário"
VOTER_ENABLED = "Eleitor foi habilitado"


@dataclass(frozen=True)
class MessageRule:
    """One message rule on the event description.

    ``op`` is ``"ilike"`` (SQL ILIKE pattern: ``%`` is a wildcard, letter case
    is ignored, accents and square brackets are literal) or ``"equals"``
    (exact text: case, accents and spaces count).
    """

    number: int
    group: str
    op: str
    pattern: str


# The sixteen message rules, numbered in their natural order, with their group.
MESSAGE_RULES: tuple[MessageRule, ...] = (
    MessageRule(1, "metadata", "ilike", "Zona Eleitoral%"),
    MessageRule(2, "metadata", "ilike", "Seção Eleitoral%"),
    MessageRule(3, "metadata", "ilike", "Município%"),
    MessageRule(4, "metadata", "ilike", "Local de Votação%"),
    MessageRule(5, "metadata", "ilike", "Turno da UE%"),
    MessageRule(6, "metadata", "ilike", "Identificação do Modelo de Urna%"),
    MessageRule(7, "ready", "ilike", "Urna pronta para receber vot%"),
    MessageRule(8, "vote", "equals", "Aguardando digitação do identificador do eleitor"),
    MessageRule(9, "vote", "equals", "Identificador do eleitor digitado pelo mesário"),
    MessageRule(10, "vote", "equals", "Eleitor foi habilitado"),
    MessageRule(11, "vote", "ilike", "Voto confirmado par%"),
    MessageRule(12, "vote", "equals", "O voto do eleitor foi computado"),
    MessageRule(13, "biometric", "ilike", "%Digital%"),
    MessageRule(14, "biometric", "ilike", "Tipo de habilitação do eleitor [biométrica]%"),
    MessageRule(15, "biometric", "ilike", "Solicita digital%"),
    MessageRule(16, "biometric", "equals", "Solicitação de dado pessoal do eleitor para habilitação manual"),
)

RULE_GROUPS: tuple[str, ...] = ("metadata", "ready", "vote", "biometric")

# Election days (both rounds) and the day after each, for sections that close after midnight.
ACCEPTED_DATES: tuple[str, ...] = ("2024-10-27", "2024-11-29", "2024-10-28", "2024-11-30")

# The day after each election day: events on these dates come from sections that closed late.
LATE_DATES: tuple[str, ...] = ("2024-10-28", "2024-11-30")

# The 26 state codes whose archives are processed by default.
STATES: tuple[str, ...] = (
    "AC", "AL", "AP", "AM",
    "BA", "CE", "ES", "GO",
    "MA", "MT", "MS", "MG",
    "PA", "PB", "PR", "PE",
    "PI", "RJ", "RN", "RS",
    "RO", "RR", "SC", "SP",
    "SE", "TO",
)


@dataclass(frozen=True)
class NameLayout:
    """Where the city, zone and section codes sit in a machine log name.

    The log name up to its first ``-`` holds the codes at fixed 1-based
    positions: ``o`` + city (5 digits) + zone (4) + section (4).
    """

    city: tuple[int, int] = (2, 5)
    zone: tuple[int, int] = (7, 4)
    section: tuple[int, int] = (11, 4)


@dataclass(frozen=True)
class LogProfile:
    """All values that decide which events count and how votes are found."""

    rules: tuple[MessageRule, ...] = MESSAGE_RULES
    start_marker: str = START_MARKER
    end_marker: str = END_MARKER
    dates: tuple[str, ...] = ACCEPTED_DATES
    states: tuple[str, ...] = STATES
    layout: NameLayout = field(default_factory=NameLayout)
    round_no: int = 2


DEFAULT_PROFILE = LogProfile()


def rules_in_group(group: str, rules: tuple[MessageRule, ...] = MESSAGE_RULES) -> tuple[MessageRule, ...]:
    """The rules of one group, in rule order."""
    return tuple(r for r in rules if r.group == group)


def rule_by_number(number: int, rules: tuple[MessageRule, ...] = MESSAGE_RULES) -> MessageRule:
    """Look a rule up by its number."""
    for r in rules:
        if r.number == number:
            return r
    raise KeyError(number)
