"""Extract the tables and columns that audited statements read and write.

Within each query block, identifiers are matched by their position after keywords and checked against the column
dictionary. This is not a full SQL parser and does not expand views or procedures, so a statement with
unresolved references is flagged instead of guessed at.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeeper.functions.text import bare_statement
from trailkeeper.functions.values import prevent_inlining
from trailkeeper.operators.joins import left_join_spread
from trailkeeper.reports.query_blocks import (
    QUOTED_CHARACTERS,
    SUBQUERY_PLACEHOLDER,
    unescape_identifier,
    mask_bracketed_text,
    split_query_blocks,
    escape_quoted_identifiers,
)
from trailkeeper.workspace import stage

# SQL keywords that cannot be the name of a table, alias or column.
_KEYWORDS = """
    ALL AND ANY AS ASC BEGIN BETWEEN BY CASE CHECK CONNECT CONSTRAINT CROSS CURRENT_DATE CURRENT_TIMESTAMP
    DATE DEFAULT DELETE DESC DISTINCT ELSE END ESCAPE EXCEPT EXISTS FALSE FETCH FIRST FOR FOREIGN FROM FULL
    GROUP HAVING IN INNER INSERT INTERSECT INTERVAL INTO IS JOIN LAST LEFT LIKE LIMIT MATCHED MINUS NATURAL
    NOT NOWAIT NULL NULLS OF OFFSET ON ONLY OR ORDER OUTER OVER PARTITION PRIMARY PRIOR PURGE RETURNING RIGHT
    ROWNUM ROWS SELECT SET START SYSDATE SYSTIMESTAMP TABLE THEN TIMESTAMP TRUE UNION UNIQUE UPDATE USING
    VALUES WHEN WHERE WITH
""".split()

_WORD_CHARS = rf"\p{{L}}\w$#{QUOTED_CHARACTERS}"
_WORD = rf"[\p{{L}}_{QUOTED_CHARACTERS}][{_WORD_CHARS}]*+"
_WORD_START = rf"(?<![{_WORD_CHARS}.])"
_IDENTIFIER = rf"(?!(?:{'|'.join(_KEYWORDS)})(?![{_WORD_CHARS}])){_WORD}"
_QUALIFIED_NAME = rf"{_IDENTIFIER}(?:\.{_WORD}){{0,2}}+"
_QUALIFIED_NAME_LIST = rf"{_QUALIFIED_NAME}(?: ?, ?{_QUALIFIED_NAME})*+"
_TABLE = rf"{_QUALIFIED_NAME}(?: (?:AS )?{_IDENTIFIER})?"

_WRITE_KEYWORDS = "INSERT INTO|MERGE INTO|DELETE FROM|DELETE|(?<!FOR )UPDATE|(?:CREATE|ALTER|DROP|TRUNCATE) TABLE"
_TARGET_TABLE = (
    rf"{_WORD_START}(?:{_WRITE_KEYWORDS}) (?:IF (?:NOT )?EXISTS )?({_TABLE})"
)
_LEADING_SOURCE = rf"{_WORD_START}(?:FROM|JOIN|USING) {_TABLE}(?: ?, ?{_TABLE})*+"
_SOURCES = r"\b(?:FROM|USING) .*?(?= (?:WHERE|GROUP|HAVING|ORDER|CONNECT|START|FOR|FETCH|LIMIT|SET|RETURNING)\b|$)"
_SOURCE = rf"(?:\b(?:FROM|JOIN|USING) |, ?)({_TABLE})(?![{_WORD_CHARS}!])"
_NON_SOURCE_FROM = r"\b(EXTRACT ?\(|TRIM ?\()[^()]*? FROM\b|\bDISTINCT FROM\b"
_CTE_NAME = rf"(?:\bWITH|,) ?({_IDENTIFIER})(?: ?\([^()]*\))? AS ?\("

_TARGET_COLUMN_LIST = rf"(?:\bINSERT(?: INTO {_TABLE})?|(?:\bSET|,)(?= ?\([^()]*\) ?=)) ?\( ?({_QUALIFIED_NAME_LIST}) ?\)"
_INSERT_WITHOUT_COLUMNS = rf"^INSERT INTO {_TABLE}(?: VALUES\b| WITH\b|$)"
_ASSIGNED_COLUMN = rf"(?:\bSET |, ?)({_QUALIFIED_NAME}) ?="
_DEFINED_COLUMN = rf"[(,] ?({_IDENTIFIER}) {_WORD}"
_READ_COLUMN = (
    rf"{_WORD_START}({_QUALIFIED_NAME}(?:\.\*)?+)(?! ?\()|(?<=SELECT |DISTINCT |, |,)\*"
)
_COLUMN_ALIAS = rf"(?:\bAS|[)?]|\bEND|{_WORD_START}{_QUALIFIED_NAME}) ({_IDENTIFIER})(?= ?[,)]| FROM\b)"

# Procedural code, table functions, parenthesised joins and database links.
_UNSUPPORTED_SYNTAX = rf"^(?:BEGIN|DECLARE|CALL|EXEC|EXECUTE)\b|\b(?:FROM|JOIN) ?(?:TABLE|{_QUALIFIED_NAME})? ?\(|@"

_TABLE_KEY = ["owner_name", "table_name"]
_COLUMN_KEY = [*_TABLE_KEY, "column_name"]
_STATEMENT_KEY = ["digest", "schema"]


def extract_statement_objects(
    base_df: DataFrame, dictionary_df: DataFrame
) -> DataFrame:
    """Return one row per audited statement and referenced table or column, with `access` set to `read` or `write`.

    Table-level rows have a null `column_name`. Unqualified tables resolve to the schema of the account that ran
    the statement. A statement that may have undetected references gets an extra row with null names and access
    `unresolved`. Each distinct statement is analysed once and joined back to its events by digest.
    """
    statement = bare_statement(F.col("sql_text"))
    events_df = stage(
        base_df.filter(F.col("sql_text") != "")
        .withColumn(
            "sql_text", prevent_inlining(escape_quoted_identifiers(F.col("sql_text")))
        )
        .select(
            "sessionid", "event_timestamp", "dbusername", statement.alias("statement")
        )
        .withColumn("digest", F.unhex(F.sha2("statement", 256)))
    )
    blocks_df = stage(
        _extract_block_references(events_df.select("digest", "statement").distinct())
    )
    unqualified_df = blocks_df.filter(
        F.exists("tables", lambda table: table["owner"].isNull() & ~table["derived"])
    )
    events_df = left_join_spread(
        events_df.drop("statement"),
        stage(unqualified_df.select("digest").distinct()),
        ["digest"],
    )
    events_df = events_df.withColumn(
        "schema", F.expr("nvl(IF(_matched, dbusername, NULL), '')")
    ).drop("_matched")

    statements_df = stage(
        events_df.select(_STATEMENT_KEY).distinct().join(blocks_df, "digest")
    )
    objects_df = stage(
        _resolve_references(statements_df, dictionary_df.select(_COLUMN_KEY).distinct())
    )
    matched_df = left_join_spread(events_df, objects_df, _STATEMENT_KEY).filter(
        "_matched"
    )
    return matched_df.select(
        "sessionid",
        "event_timestamp",
        "dbusername",
        *_COLUMN_KEY,
        "access",
        "in_dictionary",
    )


def _extract_references(
    text: Column, pattern: str, access: str, group: int = 1
) -> Column:
    """Return the distinct matches of `pattern` in `text`, split on commas, as (`text`, `access`) structs."""
    matches = F.split(
        F.array_join(F.regexp_extract_all(text, F.lit(pattern), group), ","), " ?, ?"
    )
    refs = F.array_remove(F.array_distinct(matches), "")
    return F.transform(
        refs, lambda ref: F.struct(ref.alias("text"), F.lit(access).alias("access"))
    )


def _extract_block_references(statements_df: DataFrame) -> DataFrame:
    """Extract each query block's raw `tables` and `columns`, and the `outer` tables it may reference.

    `opaque` flags blocks with unsupported syntax or unmatched parentheses in their statement.
    """
    text = F.col("text")
    cleaned_sql = F.regexp_replace("statement", _NON_SOURCE_FROM, "$1 ")
    from_clause = F.regexp_extract(
        mask_bracketed_text(F.regexp_replace(text, _TARGET_TABLE, "")), _SOURCES, 0
    )
    table_refs = F.concat(
        _extract_references(text, _TARGET_TABLE, "write"),
        _extract_references(from_clause, _SOURCE, "read"),
    )

    non_read_pattern = "|".join(
        [_TARGET_COLUMN_LIST, _TARGET_TABLE, _LEADING_SOURCE, _ASSIGNED_COLUMN]
    )
    non_column_names = F.concat(
        F.regexp_extract_all(text, F.lit(_COLUMN_ALIAS)),
        "subqueries",
        "tables.alias",
        "tables.path",
    )
    read_refs = _extract_references(
        F.regexp_replace(text, non_read_pattern, " ; "), _READ_COLUMN, "read", group=0
    )
    dml_refs = F.concat(
        _extract_references(text, _TARGET_COLUMN_LIST, "write"),
        _extract_references(
            F.when(text.rlike(_INSERT_WITHOUT_COLUMNS), "*").otherwise(""),
            r"(\*)",
            "write",
        ),
        _extract_references(text, _ASSIGNED_COLUMN, "write"),
        read_refs,
    )
    is_ddl = text.rlike("^(?:CREATE|ALTER|DROP|TRUNCATE) TABLE ")
    column_refs = F.when(
        is_ddl, _extract_references(text, _DEFINED_COLUMN, "write")
    ).when(F.size("tables") > 0, dml_refs)
    statement_tables = F.flatten(
        F.collect_list("tables").over(Window.partitionBy("digest"))
    )
    return (
        statements_df.filter(
            ~F.col("statement").rlike("^(?:GRANT|REVOKE|AUDIT|NOAUDIT) ")
        )
        .withColumn(
            "subqueries",
            F.array_append(
                F.regexp_extract_all("statement", F.lit(_CTE_NAME)),
                SUBQUERY_PLACEHOLDER,
            ),
        )
        .withColumn("cut", prevent_inlining(split_query_blocks(cleaned_sql)))
        .select(
            "digest",
            "subqueries",
            "cut.paired",
            F.posexplode("cut.blocks").alias("block", "parts"),
        )
        .select("*", "parts.*")
        .withColumn("tables", prevent_inlining(F.transform(table_refs, _table)))
        .withColumn("other_names", prevent_inlining(non_column_names))
        .select(
            "digest",
            "block",
            "tables",
            F.when(F.col("nested"), F.array_except(statement_tables, "tables"))
            .otherwise(F.array())
            .alias("outer"),
            F.transform(column_refs, _parse_column_reference).alias("columns"),
            (~F.col("paired") | text.rlike(_UNSUPPORTED_SYNTAX)).alias("opaque"),
        )
    )


def _table(mention: Column) -> Column:
    """Parse `OWNER.NAME ALIAS` into a struct. The alias defaults to the table name; `derived` marks a subquery."""
    qualified_name = F.substring_index(mention["text"], " ", 1)
    return F.struct(
        qualified_name.alias("path"),
        F.try_element_at(F.split(qualified_name, r"\."), F.lit(-2)).alias("owner"),
        F.substring_index(qualified_name, ".", -1).alias("name"),
        F.element_at(F.split(mention["text"], "[ .]"), -1).alias("alias"),
        mention["access"].alias("access"),
        F.array_contains("subqueries", qualified_name).alias("derived"),
    )


def _parse_column_reference(mention: Column) -> Column:
    """Parse a column reference. A read is ambiguous (`doubtful`) if a table, CTE or alias has the same name."""
    name_parts = F.split(mention["text"], r"\.")
    return F.struct(
        F.try_element_at(name_parts, F.lit(-2)).alias("qualifier"),
        F.element_at(name_parts, -1).alias("name"),
        mention["access"].alias("access"),
        (
            (mention["access"] == "read")
            & F.array_contains("other_names", mention["text"])
        ).alias("doubtful"),
    )


def _resolve_references(blocks_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Return each statement's distinct tables and columns, plus an `unresolved` row if resolution is incomplete."""
    lookup_df = dictionary_df.withColumn("in_dictionary", F.lit(True))
    tables_df = _with_table_key(
        blocks_df.withColumn("table", F.explode("tables")).filter("NOT table.derived")
    )
    tables_df = tables_df.join(
        lookup_df.drop("column_name").distinct(), _TABLE_KEY, "left"
    )
    columns_df = stage(_resolve_column_tables(blocks_df, lookup_df))
    resolved_df = columns_df.filter("placed").drop("placed")
    is_star = F.col("column_name") == "*"
    expanded_df = (
        resolved_df.filter(is_star)
        .drop("column_name", "in_dictionary")
        .join(lookup_df, _TABLE_KEY)
    )
    unresolved_df = (
        blocks_df.filter("opaque")
        .select(_STATEMENT_KEY)
        .union(columns_df.filter("NOT placed").select(_STATEMENT_KEY))
    )
    return (
        expanded_df.unionByName(resolved_df.filter(~is_star))
        .unionByName(
            tables_df.select(
                *_STATEMENT_KEY, *_TABLE_KEY, "table.access", "in_dictionary"
            ),
            True,
        )
        .unionByName(unresolved_df.withColumn("access", F.lit("unresolved")), True)
        .fillna({"in_dictionary": False})
        .distinct()
    )


def _with_table_key(rows: DataFrame) -> DataFrame:
    owner = F.coalesce(
        unescape_identifier("table.owner"), F.nullif("schema", F.lit(""))
    )
    return rows.withColumns(
        {"owner_name": owner, "table_name": unescape_identifier("table.name")}
    )


def _resolve_column_tables(blocks_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Resolve each column to its highest-priority candidate table, or set `placed` to false.

    In priority order: a table in the block that matches by qualifier or dictionary lookup; a subquery in the
    block, which reports its own columns; a matching table in another block; the block's only candidate table.
    """
    column = F.col("column")
    table = F.col("table")
    is_local = F.col("place") < F.size("own")

    def is_candidate(table_ref: Column) -> Column:
        access_matches = (column["access"] == "read") | (table_ref["access"] == "write")
        return F.coalesce(column["qualifier"] == table_ref["alias"], access_matches)

    is_match = (
        column["qualifier"].isNotNull()
        | (column["name"] == "*")
        | F.col("in_dictionary")
    )
    priority = (
        F.when(is_local & is_match, 1)
        .when(is_local & table["derived"], 2)
        .when(table.isNotNull() & is_match, 3)
        .when(is_local & (F.size("own") == 1) & ~column["doubtful"], 4)
    )
    best_priority = F.min("claim").over(
        Window.partitionBy(*_STATEMENT_KEY, "block", "column")
    )
    return (
        blocks_df.withColumn("column", F.explode("columns"))
        .withColumn("own", prevent_inlining(F.filter("tables", is_candidate)))
        .select(
            "*",
            F.posexplode_outer(F.concat("own", F.filter("outer", is_candidate))).alias(
                "place", "table"
            ),
        )
        .transform(_with_table_key)
        .withColumn("column_name", unescape_identifier(column["name"]))
        .join(lookup_df, _COLUMN_KEY, "left")
        .withColumn("claim", priority)
        .withColumn("best", best_priority)
        .filter(
            "IF(best IS NULL, NOT column.doubtful, claim = best AND NOT table.derived)"
        )
        .select(
            *_STATEMENT_KEY,
            *_COLUMN_KEY,
            "column.access",
            "in_dictionary",
            F.isnotnull("best").alias("placed"),
        )
    )
