"""Personal data: regular expressions propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A look-behind starts each search at the beginning of a run, so that long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?= ?[0-9A-Z])")
#: Characters of an account number in each country that has fixed them.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
        26: "IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: What follows the first four characters, by the length of the whole number; None where no length is fixed.
IBAN_REST = {n: re.compile(rf"(?: ?[0-9A-Z]){{{n - 4 if n else '11,30'}}}(?![0-9A-Za-z])") for n in {None, *IBAN_LENGTHS.values()}}
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

CONTEXT_CHARS = 60
CONTEXT_SCORE = 0.3
MIN_SCORE = 0.5
SPANS_SQL = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the last digit of a card number is its Luhn check digit."""
    total = sum(map(int, number[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _is_ip(text: str) -> bool:
    return all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in text.split(".")))


def _is_card(text: str) -> bool:
    number = _digits(text)
    return 13 <= len(number) <= 19 and luhn(number)


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each @ sign is extended both ways, so that texts without one cost nothing."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def account_numbers(text: str) -> Iterator[tuple[int, int]]:
    """Valid international account numbers, each as long as its country has them, whatever words or numbers follow."""
    free = 0
    for head in IBAN.finditer(text):
        rest = IBAN_REST[IBAN_LENGTHS.get(head[0][:2])].match(text, head.end()) if head.start() >= free else None
        if rest and mod_97((head[0] + rest[0]).replace(" ", "")):
            free = rest.end()
            yield head.start(), free


def _matches(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if valid(m[0]))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how to find it, how sure its form alone makes it, and words that support it."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    context: tuple[str, ...]


KINDS = (
    Kind("email", emails, 0.9, ("mail", "contact", "write")),
    Kind("ip", _matches(IP, _is_ip), 0.6, ("ip", "address", "host", "server")),
    Kind("card", _matches(CARD, _is_card), 0.7, ("card", "credit", "visa", "payment")),
    Kind("phone", _matches(PHONE, _is_phone), 0.7, ("phone", "call", "tel", "mobile", "fax")),
    Kind("iban", account_numbers, 0.8, ("iban", "account", "bank", "konto")),
    Kind("ssn", _matches(SSN, bool), 0.4, ("ssn", "social security", "tax")),
)


def personal_spans(text: str) -> list[dict]:
    """Spans of one text, kind by kind and from left to right, with scores from 0 to 1.

    Offsets count code points and ends are exclusive.  A kind whose form alone is
    weak evidence is reported only next to a supporting word.
    """
    spans = []
    for kind in KINDS:
        for start, end in kind.find(text):
            near = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}".lower()
            score = min(1.0, kind.score + CONTEXT_SCORE * any(re.search(rf"\b{word}", near) for word in kind.context))
            if score >= MIN_SCORE:
                spans.append({"kind": kind.name, "start": start, "end": end, "score": score})
    return spans


def personal_data(text: Column) -> Column:
    """Array of the personal data spans of a text; empty for a null or empty text."""

    @F.arrow_udf(SPANS_SQL)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([personal_spans(t.as_py() or "") for t in texts], _SPANS)

    return find(text)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and the array ``spans``; other columns are ignored."""
    return docs.select(F.col(id_col), personal_data(F.col(text_col)).alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of the common kinds in each document, a checksum of their places, and all spans as text."""
    common = ("email", "ip", "card", "phone")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs).select(
        "doc_id",
        *map(count, common),
        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(*common))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )
