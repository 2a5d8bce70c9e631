"""Truncation, cleaning and normalisation of SQL text."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of characters of a statement shown on a page or stored in a replica.
STORED_TEXT_LENGTH = 4000

# ECMAScript whitespace. Unlike Java's `\s`, it includes Unicode spaces and U+FEFF. It excludes U+0085.
WHITE_SPACE = (
    r"[\t\n\x0B\f\r \u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"
)

NUL = "\x00"


def text_prefix(
    text: Column | str, amount: int = STORED_TEXT_LENGTH, start: int = 1
) -> Column:
    """Return up to `amount` characters from position `start`, or null if `start` is past the end."""
    return F.when(F.substring(text, start, 1) != "", F.substring(text, start, amount))


def replace_nul(text: Column | str) -> Column:
    """Replace each U+0000, which relational text columns reject, with a question mark."""
    return F.replace(text, F.lit(NUL), F.lit("?"))


def strip_after_keyword(text: Column | str, keyword: str = "UNLOCK") -> Column:
    """Delete the white space after every `keyword`, so `UNLOCK TABLES` becomes `UNLOCKTABLES`.

    The match is case-sensitive and ignores word borders.
    """
    return F.regexp_replace(text, f"({re.escape(keyword)}){WHITE_SPACE}+", "$1")


def clean_text(text: Column | str) -> Column:
    """Sanitise a statement for storage in the PostgreSQL replica."""
    return strip_after_keyword(replace_nul(text))


def _is_ascii(text: Column | str) -> Column:
    return F.length(text) == F.octet_length(text)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. `translate` is slow, so it is used only for non-ASCII text."""
    return F.when(_is_ascii(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only."""
    return F.when(_is_ascii(text), F.upper(text)).otherwise(
        F.translate(text, ascii_lowercase, ascii_uppercase)
    )


def statement_shape(text: Column | str) -> Column:
    """Uppercase a statement, collapse whitespace and mask each literal or list of literals as `?`."""
    strings_masked = F.regexp_replace(
        F.replace(ascii_upper(text), F.lit(NUL)), "'[^']*'", "?"
    )
    literals_masked = F.regexp_replace(
        strings_masked, r"[0-9?](?:[0-9?,\s]*[0-9?])?", "?"
    )
    return F.trim(F.regexp_replace(literals_masked, r"\s+", " "))


def bare_statement(text: Column | str) -> Column:
    """Normalise a statement to uppercase keywords, identifiers and punctuation.

    Unlike `statement_shape`, this preserves digits in identifiers, strips comments and identifier
    quotes, and masks bind variables.
    """
    upper = ascii_upper(text)
    # Match string literals and comments in one pass, since either may contain the other's opening delimiter.
    comments_stripped = F.when(
        F.contains(text, F.lit("--")) | F.contains(text, F.lit("/*")),
        F.regexp_replace(
            upper, r"(?s)((?:'[^']*+')++)|--[^\n]*|/\*.*?(?:\*/|\z)", "$1\0"
        ),
    ).otherwise(upper)
    strings_masked = F.replace(
        F.regexp_replace(comments_stripped, r"'[^']*'\x00?", "?"), F.lit('"')
    )
    binds_masked = F.regexp_replace(strings_masked, r":\w+", "?")
    literals_masked = F.regexp_replace(
        binds_masked, r"[0-9?](?<![\p{L}\w$#].)(?:[0-9?,.\s]*[0-9?])?", "?"
    )
    return F.trim(F.regexp_replace(literals_masked, r"[\p{Z}\p{Cc}\x{FEFF}]+", " "))
