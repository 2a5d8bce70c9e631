"""Split SQL statements into query blocks, each with its own name resolution scope."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replaces an extracted subquery in its enclosing block.
SUBQUERY_PLACEHOLDER = "SUBQUERY#"

# Parentheses nested deeper than this stay unresolved.
_MAX_NESTING_DEPTH = 24

# In quoted identifiers, lowercase and special ASCII characters are mapped to this Unicode private use range,
# so they are unaffected by upper-casing and match as word characters.
QUOTED_CHARACTERS = r"\uE020-\uE07E"
_SPECIAL_CHARS = "".join(
    c
    for c in map(chr, range(0x20, 0x7F))
    if not (c.isupper() or c.isdigit() or c in '_$#"')
)
_ESCAPED_CHARS = "".join(chr(0xE000 + ord(c)) for c in _SPECIAL_CHARS)

_TOKEN = r"""(?s)'[^']*+'|--[^\n]*+|/\*.*?(?:\*/|\z)|"[^"]*+"|[^'"/-]++|."""
_INNERMOST_SUBQUERY = r"\( ?((?:SELECT|WITH)\b[^()]*+)\)"
_INNERMOST_BRACKETS = r"\((?! ?(?:SELECT|WITH)\b)([^()]*+)\)"
_BRACKET_PLACEHOLDERS = "\ue000\ue001"
_BLOCK_DELIMITER = (
    r";|\b(?:UNION(?: ALL)?|INTERSECT|MINUS|EXCEPT)\b(?![$#])|(?<![\w$#.])(?=SELECT\b)"
)


def escape_quoted_identifiers(text: Column) -> Column:
    """Escape each quoted identifier as a single case-preserving word. String literals and comments are unchanged."""
    escaped_tokens = F.transform(
        F.regexp_extract_all(text, F.lit(_TOKEN), 0),
        lambda token: F.when(
            token.startswith('"'), F.translate(token, _SPECIAL_CHARS, _ESCAPED_CHARS)
        ).otherwise(token),
    )
    return F.when(text.contains('"'), F.array_join(escaped_tokens, "")).otherwise(text)


def unescape_identifier(name: Column | str) -> Column:
    """Restore the original characters of an escaped identifier."""
    return F.translate(name, _ESCAPED_CHARS, _SPECIAL_CHARS)


def split_query_blocks(statement: Column) -> Column:
    """Split a normalised statement into `blocks` of (`text`, `nested`). `paired` is true if all parentheses matched.

    Subqueries are extracted innermost first. The remainder is split before each `SELECT` and between statements.
    """

    def extract_innermost(acc: Column, _: Column) -> Column:
        subqueries = F.regexp_extract_all(acc["rest"], F.lit(_INNERMOST_SUBQUERY))
        outer_sql = F.regexp_replace(
            acc["rest"], _INNERMOST_SUBQUERY, f" {SUBQUERY_PLACEHOLDER} "
        )
        remaining_sql = F.regexp_replace(
            outer_sql, _INNERMOST_BRACKETS, "$1".join(_BRACKET_PLACEHOLDERS)
        )
        next_acc = F.struct(
            remaining_sql.alias("rest"),
            F.concat(acc["inner"], subqueries).alias("inner"),
        )
        return F.when(acc["rest"].contains("("), next_acc).otherwise(acc)

    def split_blocks(text: Column, is_nested: bool) -> Column:
        parts = F.split(
            F.regexp_replace(F.translate(text, _BRACKET_PLACEHOLDERS, "()"), " +", " "),
            _BLOCK_DELIMITER,
        )
        block_texts = F.array_remove(F.transform(parts, lambda part: F.trim(part)), "")
        return F.transform(
            block_texts,
            lambda part: F.struct(part.alias("text"), F.lit(is_nested).alias("nested")),
        )

    def build_result(acc: Column) -> Column:
        blocks = F.concat(
            split_blocks(acc["rest"], False),
            split_blocks(F.array_join(acc["inner"], ";"), True),
        )
        return F.struct(
            blocks.alias("blocks"), (~acc["rest"].rlike("[()]")).alias("paired")
        )

    separate_inserts = F.regexp_replace(statement, " INTO ", " ; INSERT INTO ")
    expanded_sql = F.when(
        statement.rlike("^INSERT (?:ALL|FIRST) "), separate_inserts
    ).otherwise(statement)
    initial_acc = F.struct(
        expanded_sql.alias("rest"), F.array().cast("array<string>").alias("inner")
    )
    return F.aggregate(
        F.lit([0] * _MAX_NESTING_DEPTH), initial_acc, extract_innermost, build_result
    )


def mask_bracketed_text(text: Column) -> Column:
    """Replace each parenthesised part of `text` with an exclamation mark."""
    return F.aggregate(
        F.lit([0] * _MAX_NESTING_DEPTH),
        text,
        lambda acc, _: F.when(
            acc.contains("("), F.regexp_replace(acc, r" ?\([^()]*+\)", "!")
        ).otherwise(acc),
    )
