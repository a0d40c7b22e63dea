"""Text expressions: validity guards, name normalization, scrubbing, encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Placeholder values that mark a missing company name or ticker in the
#: hand-kept lists.  They are compared exactly, without trimming.
INVALID_KEY_TEXTS = ("", "N/A")

#: A run of characters that are neither Unicode letters nor digits.
NON_WORD_RUN = r"[^\p{L}\p{N}]+"

#: Leading or trailing Unicode white space (spaces, tabs, no-break spaces,
#: line breaks); Spark's ``trim`` only removes the ASCII space.
OUTER_WHITE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_key(c) -> Column:
    """True for a usable name or ticker: not NULL, not '' and not 'N/A'.

    The comparison is exact, so ' N/A' and the ticker 'NA' are valid.
    """
    c = _col(c)
    return c.isNotNull() & ~c.isin(*INVALID_KEY_TEXTS)



def normalize_name(c) -> Column:
    """Lower-case, turn each run of non letters/digits into one space, trim.

    No Unicode normalization is applied, so a combining mark separates words.
    The result is '' for a name without letters or digits.
    """
    return F.trim(F.regexp_replace(F.lower(_col(c)), NON_WORD_RUN, " "))


def pad_spaces(c) -> Column:
    """' ' + value + ' ', so that whole words can be found with ``contains``."""
    return F.concat(F.lit(" "), _col(c), F.lit(" "))


def strip_unicode_space(c) -> Column:
    """Remove leading and trailing Unicode white space, keeping case."""
    return F.regexp_replace(_col(c), OUTER_WHITE_SPACE, "")


def scrub_text(c) -> Column:
    """Snapshot clean-up: each '\\n' becomes a space, ',' and ';' are deleted.

    '\\r' and all other characters are kept.
    """
    return F.translate(_col(c), "\n,;", " ")


def percent_encode(c) -> Column:
    """UTF-8 percent-encoding that keeps only A-Z a-z 0-9 - . _ ~.

    ``url_encode`` follows HTML form encoding, which writes a space as '+',
    keeps '*' and encodes '~'; those three cases are aligned afterwards
    ('+' in the input is already '%2B').
    """
    encoded = F.url_encode(_col(c))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))
