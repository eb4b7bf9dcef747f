"""Personal data in texts, also when it is disguised.

Plain e-mail addresses, IPv4 addresses, card and phone numbers are found in the text as it stands.
Then small transducers rewrite disguises — look-alike and full-width characters, invisible characters,
spelled-out digits, "(at)" and "dot" — while keeping, for every character written, the source
characters it came from. The same detectors run on the rewritten text, and what they find there is
reported at its place in the source. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column

from leakaudit.llm.common import per_text

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")

# characters that look like ASCII ones: Cyrillic, then Greek; full-width forms follow by rule
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіј" + "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxij" + "ABEZHIKMNOPTYXo", strict=True))
LOOK_ALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
NUMBER_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
                "six": "6", "seven": "7", "eight": "8", "nine": "9"}
ODD = re.compile("[" + re.escape("".join(LOOK_ALIKES)) + INVISIBLE + "]")
BRACKETED_AT = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?"
BRACKETED_DOT = r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?"
SAID_DOT = rf"(?:{BRACKETED_DOT}| dot )"
NUMBER = "(?:" + "|".join(NUMBER_WORDS) + ")"
SPELLED = re.compile(rf"(?i)(?<![^\W_])(?:plus[ -]+)?{NUMBER}(?:(?:{SAID_DOT}|[ ,.-]{{1,3}})(?:{NUMBER}|[0-9]+)){{3,}}(?![^\W_])")
TOKEN = re.compile(rf"(?i)plus[ -]+|{NUMBER}|[0-9]+|{SAID_DOT}|[ ,.-]+")
DOT_IN_NUMBER = re.compile(rf"(?i)(?<=[0-9]){SAID_DOT}(?=[0-9])")
# an IPv4 address with some numbers spelled digit by digit
OCTET = rf"(?:[0-9]{{1,3}}|{NUMBER}(?:[ -]{NUMBER}){{0,2}})"
SPELLED_IP = re.compile(rf"(?i)(?<![^\W_]){OCTET}(?:(?:{SAID_DOT}|\.){OCTET}){{3}}(?![^\W_])")
SPELLED_DIGIT = re.compile(rf"(?ai){NUMBER}")
NAME = r"[A-Za-z0-9_%+-]+"
# what stands after the name in a disguised address, and the name itself, which is read backwards from there
HOST = re.compile(
    rf"(?i)(?:{BRACKETED_AT}| ?@ ?)[A-Za-z0-9-]+(?:(?:\.|{BRACKETED_DOT}| dot )[A-Za-z0-9-]+)+"
    rf"| at [A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?: dot [A-Za-z0-9-]+|{BRACKETED_DOT}[A-Za-z0-9-]+)+")
BEFORE = regex.compile(rf"(?ri){NAME}(?:(?:\.|{BRACKETED_DOT}| dot ){NAME})*")
AT_OR_DOT = re.compile(rf"(?i){BRACKETED_AT}|{BRACKETED_DOT}| dot | at | ?@ ?")
HINT = re.compile(r"(?i)[\[({<] ?(?:at|@|dot|\.) ?[\])}>]| dot | @|@ ")

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
RESULT = pa.struct([("plain", pa.list_(SPAN)), ("disguised", pa.list_(SPAN))])
SPANS_DDL = "array<struct<kind: string, start: bigint, end: bigint>>"
RESULT_DDL = f"struct<plain: {SPANS_DDL}, disguised: {SPANS_DDL}>"
Spans = list[tuple[str, int, int]]


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid_ip(address: str) -> bool:
    parts = (p.lstrip("0") for p in address.split("."))
    return all(len(p) < 4 and int(p or "0") < 256 for p in parts)


def emails(text: str) -> Spans:
    """From each @ with a domain back over the characters allowed before it: linear in the text."""
    found, free = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        before = text[free:m.start()]
        start = m.start() - (len(before) - len(before.rstrip(LOCAL)))
        if start < m.start():
            found.append(("email", start, m.end()))
        free = m.end() if start < m.start() else m.start() + 1
    return found


def identifiers(text: str) -> Spans:
    """Plain personal data, leftmost and not overlapping within a kind, in order of kind and place."""
    found = emails(text)
    if DIGITS.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if valid_ip(m.group())]
        for m in CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS.findall(m.group())) <= 15] if "+" in text else []
    return found


class Aligned:
    """A rewritten text with, for each of its characters, where it began and ended in the source."""

    def __init__(self, text: str):
        self.text, self.start, self.end = text, range(len(text)), range(1, len(text) + 1)

    def rewrite(self, places: Iterable[tuple[int, int]], replacement: Callable[[str], str]) -> Aligned:
        """Replace what stands at the places; the characters written stand for the whole place."""
        parts, start, end, at = [], [], [], 0
        for a, b in places:
            new = replacement(self.text[a:b])
            if new == self.text[a:b]:
                continue
            parts += [self.text[at:a], new]
            start += [*self.start[at:a], *[self.start[a]] * len(new)]
            end += [*self.end[at:a], *[self.end[b - 1]] * len(new)]
            at = b
        if at:
            out = Aligned("")
            out.text = "".join(parts) + self.text[at:]
            out.start, out.end = [*start, *self.start[at:]], [*end, *self.end[at:]]
            return out
        return self


def places(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in pattern.finditer(text))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """The signs to rewrite in disguised e-mail addresses, each text part read once forwards and once backwards."""
    free = 0
    for host in HOST.finditer(text):
        if name := BEFORE.match(text, free, host.start()):
            yield from (m.span() for m in AT_OR_DOT.finditer(text, name.start(), host.end()))
            free = host.end()


def spelled_number(text: str) -> str:
    """The number in digits; dots that are said or bracketed stay, other signs between its digits go."""

    def plain(token: str) -> str:
        if token.startswith("plus"):
            return "+"
        return NUMBER_WORDS.get(token, token if token.isdigit() else "." if re.fullmatch(SAID_DOT, token) else "")

    return "".join(plain(t.lower()) for t in TOKEN.findall(text))


def spelled_ips(text: str) -> Spans:
    """IPv4 addresses with spelled numbers, whatever kind of dot stands between them."""
    found = []
    for m in SPELLED_IP.finditer(text):
        digits = SPELLED_DIGIT.sub(lambda x: NUMBER_WORDS[x.group().lower()], m.group())
        address = re.sub("[ -]", "", re.sub(f"(?i){SAID_DOT}", ".", digits))
        if digits != m.group() and IP.fullmatch(address) and valid_ip(address):
            found.append(("ip", *m.span()))
    return found


def plain_sign(text: str) -> str:
    return "@" if "at" in text.lower() or "@" in text else "."


def disguised(text: str) -> Spans:
    """What the detectors find only after the disguises are taken off, at its place in the source."""
    odd = not text.isascii() and ODD.search(text)
    aligned = Aligned(text)
    if odd:
        aligned = aligned.rewrite(places(ODD, text), lambda x: LOOK_ALIKES.get(x, ""))
    spelled = [(kind, aligned.start[a], aligned.end[b - 1]) for kind, a, b in spelled_ips(aligned.text)]
    aligned = aligned.rewrite(places(SPELLED, aligned.text), spelled_number)
    if HINT.search(aligned.text):
        aligned = aligned.rewrite(addresses(aligned.text), plain_sign)
        aligned = aligned.rewrite(places(DOT_IN_NUMBER, aligned.text), lambda x: ".")
    if aligned.text is text or aligned.text == text:
        return spelled
    found = [(kind, aligned.start[a], aligned.end[b - 1]) for kind, a, b in identifiers(aligned.text)]
    return list(dict.fromkeys(found + spelled))


def scan(raw: bytes) -> tuple[list[dict], list[dict]]:
    """(plain, disguised) spans; a disguised span that lies within a plain one of its kind is the same find.

    One that reaches beyond a plain span stands beside it: the plain one is only a fragment of it.
    """
    text = raw.decode(errors="replace")
    plain = identifiers(text)
    taken = {kind: sorted((a, b) for k, a, b in plain if k == kind) for kind in KINDS}
    more = []
    for kind, a, b in disguised(text):
        at = bisect_right(taken[kind], a, key=lambda span: span[0])
        if not at or taken[kind][at - 1][1] < b:
            more.append((kind, a, b))
    return tuple([{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in (plain, more))


def find_personal_data(text: Column) -> Column:
    """A struct column with the ``plain`` and the ``disguised`` spans (kind, start, end) of every text.

    Null and empty texts have none; long texts are read whole, in time linear in their length.
    """
    return per_text(scan, RESULT, RESULT_DDL)(text)
