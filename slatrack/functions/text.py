"""Text cleaning expressions: stripping, accent folding, money parsing, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII and Unicode separators,
# including no-break spaces, which spreadsheets often carry.
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
            + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")

# Accented vowels folded by the metro-zone city rule (ü is kept on purpose).
ACCENTED = "áéíóú"
UNACCENTED = "aeiou"


def ustrip(c: Column) -> Column:
    """Strip leading and trailing white space, tabs and no-break spaces.

    A character-set trim, not a regular expression: it is evaluated often.
    """
    return F.btrim(c, F.lit(WS_CHARS))


def fold_city(c: Column) -> Column:
    """Strip, lower-case and drop the acute accents of a city text."""
    return F.translate(F.lower(ustrip(c)), ACCENTED, UNACCENTED)


def fold_text(s: str) -> str:
    """The same folding as `fold_city`, for a Python string."""
    s = s.strip().lower()
    return s.translate(str.maketrans(ACCENTED, UNACCENTED))


def _money(c: Column, keep: str) -> Column:
    digits = F.regexp_replace(c, f"[^{keep}]", "")
    return digits.try_cast("decimal(18,2)")


def amount_number(c: Column) -> Column:
    """Dispatch amount as typed, keeping only digits and '.'; null if unreadable.

    The sign and thousands commas are dropped, so '$46,124' is 46124 and
    '45.000' is 45, while '1.250.000' does not parse.
    """
    return _money(c, "0-9.")


def parse_amount(c: Column) -> Column:
    """`amount_number`, with an unreadable or missing amount counted as 0."""
    return F.coalesce(amount_number(c), F.lit(0).cast("decimal(18,2)"))


def parse_signed_amount(c: Column) -> Column:
    """As `parse_amount` but keeping '-', for signed cost gaps."""
    return F.coalesce(_money(c, "0-9.\\-"), F.lit(0).cast("decimal(18,2)"))


def grouped_amount(c: Column) -> Column:
    """The amount when dots and commas between groups of three digits separate thousands.

    '46.124' is 46124 and '1.250.000' is 1250000. Any other text is read as
    `parse_amount` reads it.
    """
    kept = F.regexp_replace(c, "[^0-9.,]", "")
    whole = F.regexp_replace(kept, "[.,]", "").try_cast("decimal(38,2)")
    return F.when(kept.rlike(r"^[0-9]{1,3}([.,][0-9]{3})+$"), whole).otherwise(parse_amount(c))


def is_blank(c: Column) -> Column:
    """True for null text or text made only of white space."""
    return c.isNull() | (ustrip(c) == "")


def row_key(*cols: str | Column, sep: str = "_", null_text: str = "nan") -> Column:
    """Join the chosen values as text; a null value is written as `null_text`."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(null_text)) for c in cols]
    return F.concat_ws(sep, *parts)


def contains_any(text: Column, keywords: list[str] | tuple[str, ...]) -> Column:
    """True when `text` contains any of the literal keywords (false for none).

    One regular expression of quoted alternatives, so that `text` is computed
    once however many keywords there are.
    """
    kws = sorted({k for k in keywords if k is not None})
    if not kws:
        return F.lit(False)
    pattern = "|".join(r"\Q" + k.replace(r"\E", r"\E\\E\Q") + r"\E" for k in kws)
    return F.coalesce(text.rlike(pattern), F.lit(False))
