"""Text helpers: byte decoding, git path unquoting and human-readable sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"
# two code points that Unicode reserves for use inside a program
SET_ASIDE = "\ufdd0\ufdd1"


def decode_utf8_dropping_invalid(content: Column) -> Column:
    """Bytes to text, dropping each invalid UTF-8 sequence and keeping every valid character.

    ``make_valid_utf8`` marks each invalid sequence with U+FFFD and those marks are removed; a genuine
    U+FFFD is set aside before and put back after.
    """
    raw = content.cast("string")
    marked = F.make_valid_utf8(F.replace(raw, F.lit(REPLACEMENT_CHAR), F.lit(SET_ASIDE)))
    return F.when(F.is_valid_utf8(raw), raw).otherwise(
        F.replace(F.replace(marked, F.lit(REPLACEMENT_CHAR), F.lit("")), F.lit(SET_ASIDE), F.lit(REPLACEMENT_CHAR)))


# One token of a C-quoted git path: an octal byte escape, another escape, or a plain character.
_QUOTED_TOKEN = r"(?s)\\[0-7]{3}|\\.|."


def unquote_git_path(path: Column) -> Column:
    """Undo git's C quoting of a path wrapped in double quotes; other paths are returned unchanged.

    Octal escapes are bytes, the byte string decodes as UTF-8, and \\" \\\\ \\t \\n become their
    characters. The work is done by turning every token into hex and decoding once.
    """
    inner = F.substring(path, 2, F.length(path) - 2)
    tokens = F.regexp_extract_all(inner, F.lit(_QUOTED_TOKEN), 0)

    def token_hex(t: Column) -> Column:
        escaped = F.substring(t, 2, 1)
        return (
            F.when((F.length(t) == 4) & t.startswith("\\"), F.lpad(F.conv(F.substring(t, 2, 3), 8, 16), 2, "0"))
            .when(t == F.lit("\\t"), F.lit("09"))
            .when(t == F.lit("\\n"), F.lit("0A"))
            .when(t == F.lit("\\r"), F.lit("0D"))
            .when(t == F.lit("\\a"), F.lit("07"))
            .when(t == F.lit("\\b"), F.lit("08"))
            .when(t == F.lit("\\f"), F.lit("0C"))
            .when(t == F.lit("\\v"), F.lit("0B"))
            .when((F.length(t) == 2) & t.startswith("\\"), F.hex(F.encode(escaped, "UTF-8")))
            .otherwise(F.hex(F.encode(t, "UTF-8")))
        )

    decoded = decode_utf8_dropping_invalid(F.unhex(F.array_join(F.transform(tokens, token_hex), "")))
    quoted = path.startswith('"') & path.endswith('"') & (F.length(path) >= 2)
    return F.when(quoted, decoded).otherwise(path)


def human_size(size_bytes: Column) -> Column:
    """A ``du -sh`` style label: one decimal below 10 units, else a whole number; B below 1 KiB."""
    b = size_bytes.cast("double")

    def label(power: int, unit: str) -> Column:
        v = b / F.lit(float(1 << power))
        return F.when(
            v < 10, F.concat(F.format_string("%.1f", F.round(v, 1)), F.lit(unit))
        ).otherwise(F.concat(F.round(v, 0).cast("bigint").cast("string"), F.lit(unit)))

    return (
        F.when(size_bytes.isNull(), F.lit(None).cast("string"))
        .when(size_bytes >= F.lit(1 << 30), label(30, "G"))
        .when(size_bytes >= F.lit(1 << 20), label(20, "M"))
        .when(size_bytes >= F.lit(1 << 10), label(10, "K"))
        .otherwise(F.concat(size_bytes.cast("string"), F.lit("B")))
    )


def size_label_bytes(label: Column) -> Column:
    """Bytes from a ``du -sh`` label (``512K``, ``7.4M``, ``1.2G``, ``900B``), rounded down; null otherwise."""
    number = F.regexp_extract(label, r"^\s*([0-9]+(?:\.[0-9]+)?)\s*([BKMGT]?)\s*$", 1)
    unit = F.regexp_extract(label, r"^\s*([0-9]+(?:\.[0-9]+)?)\s*([BKMGT]?)\s*$", 2)
    value = number.try_cast("decimal(30,6)")
    mult = (
        F.when(unit == "K", F.lit(1024))
        .when(unit == "M", F.lit(1024 ** 2))
        .when(unit == "G", F.lit(1024 ** 3))
        .when(unit == "T", F.lit(1024 ** 4))
        .otherwise(F.lit(1))
    ).cast("decimal(20,0)")
    return F.when(number == "", F.lit(None)).otherwise(F.floor(value * mult).cast("bigint"))
