"""Expressions over detected values: entropy, validators, synthetic look-alikes and fingerprints.

All are built from Spark's higher-order array functions, so they run inside the scan stage on the
JVM with no Python round trip.
"""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validators a rule may name, as written in the rule table.
KNOWN_VALIDATORS = ("entropy>=3", "13-19, Luhn", "octets<=255", "mod 97")

DEFAULT_SALT = "fp-salt-1"


def code_points(value: Column) -> Column:
    """The value as an array of its Unicode code points (Java regex '.' spans surrogate pairs)."""
    return F.regexp_extract_all(value, F.lit("(?s)."), 0)


def shannon_entropy(value: Column, scale: int | None = 4) -> Column:
    """-sum p*log2(p) over the distinct code points of the value (case-sensitive), in bits per char."""
    chars = code_points(value)
    n = F.size(chars).cast("double")

    def add(acc: Column, c: Column) -> Column:
        p = F.size(F.filter(chars, lambda x: x == c)).cast("double") / n
        return acc + p * F.log2(p)

    h = -F.aggregate(F.array_distinct(chars), F.lit(0.0), add)
    h = F.when(n > 0, h + F.lit(0.0)).otherwise(F.lit(0.0))
    return F.round(h, scale) if scale is not None else h


def luhn_ok(value: Column) -> Column:
    """13 to 19 digits passing the Luhn check."""
    return (
        value.rlike("^[0-9]{13,19}$")
        & F.call_function("luhn_check", value)
    )


def octets_ok(value: Column) -> Column:
    """Four dot-separated numbers, each at most 255."""
    parts = F.split(value, r"\.")
    return (F.size(parts) == 4) & F.forall(
        parts, lambda x: x.rlike("^[0-9]{1,3}$") & (x.cast("int") <= 255)
    )


def iban_mod97_ok(value: Column) -> Column:
    """First four characters moved to the end, letters as 10..35: the number is 1 modulo 97."""
    v = F.upper(value)
    rearranged = F.concat(F.substring(v, F.lit(5), F.length(v)), F.substring(v, 1, 4))
    chars = code_points(rearranged)

    def step(acc: Column, c: Column) -> Column:
        code = F.ascii(c)
        is_letter = (code >= 65) & (code <= 90)
        return F.when(is_letter, F.pmod(acc * 100 + (code - 55), F.lit(97))).otherwise(
            F.pmod(acc * 10 + (code - 48), F.lit(97))
        )

    return v.rlike("^[A-Z0-9]+$") & (F.length(v) > 4) & (F.aggregate(chars, F.lit(0), step) == 1)


def validator_passes(validator: str | None, value: Column) -> Column:
    """Whether a value passes the rule's validator (a null validator keeps every value)."""
    if validator is None:
        return F.lit(True)
    if validator == "entropy>=3":
        return shannon_entropy(value, scale=None) >= F.lit(3.0)
    if validator == "13-19, Luhn":
        return luhn_ok(value)
    if validator == "octets<=255":
        return octets_ok(value)
    if validator == "mod 97":
        return iban_mod97_ok(value)
    raise ValueError(f"unknown validator: {validator!r}")


def fingerprint(value: Column, salt: str = DEFAULT_SALT) -> Column:
    """Lower-case hex SHA-256 of salt, a zero byte and the value (UTF-8)."""
    return F.sha2(F.concat(F.lit(salt), F.lit("\u0000"), value), 256)


def author_key(name: Column, salt: str = DEFAULT_SALT) -> Column:
    """Stable pseudonym of a commit author: ``author-`` and 12 hex characters of its fingerprint."""
    return F.concat(F.lit("author-"), F.substring(fingerprint(name, salt), 1, 12))


AUTHOR_ROW = ("| **Author** | ", " |")  # what stands around the name in a report


def pseudonymous_lines(body: Column, salt: str = DEFAULT_SALT) -> Column:
    """The lines of a report as (line, replaced), author names replaced by their pseudonyms; empty names,
    ``Unknown`` and pseudonyms stay."""
    before, after = AUTHOR_ROW

    def written(line: Column) -> Column:
        name = F.substring(line, F.lit(len(before) + 1), F.length(line) - len(before) - len(after))
        named = line.startswith(before) & line.endswith(after) & (F.length(line) > len(before) + len(after))
        replaced = named & (name != "Unknown") & ~name.rlike(r"\Aauthor-[0-9a-f]{12}\z")
        return F.struct(F.when(replaced, F.concat(F.lit(before), author_key(name, salt), F.lit(after))).otherwise(line).alias("line"),
                        replaced.alias("replaced"))

    return F.transform(F.split(body, "\n", -1), written)


def synthetic_lookalike(value: Column, seed: Column, *location: Column) -> Column:
    """Text as long as the value, keeping the class of each ASCII letter or digit; other characters stay.

    Characters are drawn from a hash of the seed, the location and the position, never from the value,
    so many draws for one value tell nothing about it. Only if the whole draw happens to equal the value
    is its first letter or digit moved to the next one.
    """

    def swap(c: Column, i: Column) -> Column:
        h = F.abs(F.xxhash64(seed, *location, i))
        return (F.when(c.rlike("^[A-Z]$"), F.chr(F.pmod(h, F.lit(26)) + 65))
                .when(c.rlike("^[a-z]$"), F.chr(F.pmod(h, F.lit(26)) + 97))
                .when(c.rlike("^[0-9]$"), F.chr(F.pmod(h, F.lit(10)) + 48))
                .otherwise(c))

    drawn = F.array_join(F.transform(code_points(value), swap), "")
    first = F.regexp_extract(value, "[A-Za-z0-9]", 0)
    following = F.translate(first, ascii_letters + digits, "bcdefghijklmnopqrstuvwxyzaBCDEFGHIJKLMNOPQRSTUVWXYZA1234567890")
    moved = F.regexp_replace(value, F.lit("^([^A-Za-z0-9]*)[A-Za-z0-9]"), F.concat(F.lit("$1"), following))
    return F.when(drawn == value, moved).otherwise(drawn)
