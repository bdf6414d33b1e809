"""Personal data in texts, found by anchors and grown to their full extent.

An Aho-Corasick automaton reads each text once and reports anchors: at-signs,
URL schemes, identifier cues such as "account", and the short digit patterns
with which addresses, card and phone numbers begin. At every anchor a small
parser for that kind expands to both sides and validates what it finds, so the
cost of a text is one pass plus the few places that can hold personal data.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

from pyspark.sql import DataFrame

from adfunnel.llm.common import map_rows

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account")
BASE_KINDS = KINDS[:4]

# Words that announce a personal identifier.
IDENTIFIER_CUES = ("account", "acct", "iban", "passport", "customer id", "member id", "tax id")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_QUAD = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_AUTHORITY = re.compile(r"[^\s/?#\"'<>@]+@[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?")
_ACCOUNT = re.compile(r"(?: (?:number|no\.?))? ?[:#=]? ?([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})(?![A-Za-z0-9])")

Span = tuple[int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def passes_iban(value: str) -> bool:
    """Country code, check digits and the remainder 1 of 97 over the whole number."""
    value = re.sub("[ -]", "", value).upper()
    if not re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{10,30}", value):
        return False
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _left(text: str, at: int, floor: int, allowed: frozenset) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


# A parser takes the text, the anchor's first and last position and the end of
# what its kind has consumed. It returns the new such end and a span or None.


def _email(text: str, first: int, last: int, floor: int) -> tuple[int, Span | None]:
    start = _left(text, first, floor, _LOCAL)
    domain = _DOMAIN.match(text, last + 1)
    return (domain.end(), (start, domain.end())) if start < first and domain else (floor, None)


def _ip(text: str, first: int, last: int, floor: int) -> tuple[int, Span | None]:
    quad = _QUAD.match(text, _left(text, first + 1, floor, _DIGITS))
    if not quad:
        return floor, None
    fits = all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in quad.groups())
    return quad.end(), quad.span() if fits else None


def _card(text: str, first: int, last: int, floor: int) -> tuple[int, Span | None]:
    found = _CARD.match(text, first)
    digits = found[0].replace(" ", "").replace("-", "")
    return found.end(), found.span() if 14 <= len(digits) <= 19 and passes_luhn(digits) else None


def _phone(text: str, first: int, last: int, floor: int) -> tuple[int, Span | None]:
    found = _PHONE.match(text, first)
    if not found:
        return floor, None
    digits = sum(c in _DIGITS for c in found[0])
    return found.end(), found.span() if 10 <= digits <= 15 else None


def _address(text: str, first: int, last: int, floor: int) -> tuple[int, Span | None]:
    """A URL that names its user before the host, as in ftp://user@host."""
    start = _left(text, first, floor, _SCHEME)
    authority = _AUTHORITY.match(text, last + 1)
    return (authority.end(), (start, authority.end())) if start < first and authority else (floor, None)


def _account(text: str, first: int, last: int, floor: int) -> tuple[int, Span | None]:
    """The number after a cue: an IBAN with right check digits, or an
    identifier without spaces of which at least half are digits."""
    if first and text[first - 1].isalnum():
        return floor, None
    found = _ACCOUNT.match(text, last + 1)
    if not found:
        return floor, None
    start, end = found.span(1)
    if not passes_iban(found[1]):
        end = start + len(found[1].split(" ")[0])
        digits = sum(c in _DIGITS for c in text[start:end])
        if digits < 6 or 2 * digits < end - start:
            return floor, None
    return end, (start, end)


_PARSERS: dict[str, Callable] = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "address": _address, "account": _account,
}


@lru_cache(1)
def _anchors():
    import ahocorasick

    kinds: dict[str, list[str]] = {"@": ["email"], "://": ["address"]}
    for a in "0123456789":
        kinds[f"+{a}"] = ["phone"]
        for b in "0123456789":
            kinds[f"{a}.{b}"] = ["ip"]
            for pair in (a + b, f"{a} {b}", f"{a}-{b}"):
                kinds[pair] = ["card"]
    for cue in IDENTIFIER_CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            kinds[form] = ["account"]
    automaton = ahocorasick.Automaton()
    for anchor, names in kinds.items():
        automaton.add_word(anchor, (len(anchor) - 1, names[0]))
    automaton.make_automaton()
    return automaton


def find_spans(text: str | None) -> dict[str, list[Span]]:
    """Spans of each kind in ``text``, in code points, the end exclusive. Spans
    of one kind never overlap; NULL and empty texts have none."""
    spans: dict[str, list[Span]] = {k: [] for k in KINDS}
    floor = dict.fromkeys(KINDS, 0)
    for last, (back, kind) in _anchors().iter(text) if text else ():
        first = last - back
        if first < floor[kind] and kind != "ip":
            continue
        floor[kind], span = _PARSERS[kind](text, first, last, floor[kind])
        if span:
            spans[kind].append(span)
    return spans


def listed(spans: dict[str, list[Span]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` by start, then by the order of ``kinds``, comma-joined."""
    found = sorted((s, n, e) for n, k in enumerate(kinds) for s, e in spans[k])
    return ",".join(f"{kinds[n]}:{s}:{e}" for s, n, e in found)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the count of each base kind, a digest of
    the base spans, all spans as text, and counts of the added kinds.

    NULL and empty texts have no spans; repeated rows are judged one by one;
    other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        def row(doc, text):
            spans = find_spans(text)
            base = listed(spans, BASE_KINDS)
            return (doc, *(len(spans[k]) for k in BASE_KINDS), sha256(base.encode()).hexdigest(),
                    listed(spans, KINDS), len(spans["address"]), len(spans["account"]))
        return row

    return map_rows(
        docs.select(id_col, text_col), make,
        f"{id_col} {kind}, n_email long, n_ip long, n_card long, n_phone long, "
        "base_sha256 string, spans string, n_address long, n_account long")
