"""Tests for SQL text parsing, template mining and search. All test statements are synthetic."""

from collections import defaultdict

import pytest

from tests.support import at, to_multiset, make_event, frame
from trailkeeper.layouts import BASE, COLUMN_DICTIONARY
from trailkeeper.models import templates
from trailkeeper.reports.objects import extract_statement_objects
from trailkeeper.reports.statements import search_sql_text
from trailkeeper.sources.files import Folder, scan_base_store

COLUMNS_BY_TABLE = {"S.T": ["ID", "A"], "S.U": ["ID", "B"], "ANA.OWN": ["C"]}

# Maps each statement to (objects read, objects written). A tilde stands for a space in an identifier.
EXPECTED_OBJECTS = {
    "select a, count(*) as n from s.t where zone = 'FROM s.u' -- join s.u": (
        "S.T S.T.A S.T.ZONE",
        "",
    ),
    "SELECT * FROM own FOR UPDATE NOWAIT\0": ("ANA.OWN ANA.OWN.C", ""),
    "SELECT x.id, b FROM s.t x JOIN s.u ON x.a = u.b": (
        "S.T S.U S.T.ID S.T.A S.U.B",
        "",
    ),
    'SELECT y.*, nowhere FROM "S"."T", s.u y': ("S.T S.U S.U.ID S.U.B", ""),
    "WITH w AS (SELECT a FROM s.t) SELECT extract(YEAR FROM a) FROM w": (
        "S.T S.T.A",
        "",
    ),
    "INSERT INTO s.t (id, a) VALUES (:1, 'x,y')": ("", "S.T S.T.ID S.T.A"),
    "INSERT INTO s.t VALUES (:1, :2)": ("", "S.T S.T.ID S.T.A"),
    "INSERT INTO s.t (id) SELECT id FROM s.u": ("S.U S.U.ID", "S.T S.T.ID"),
    "UPDATE s.t SET a = :v, z = z + 1 WHERE id IN (1, 2)": (
        "S.T.ID S.T.Z",
        "S.T S.T.A S.T.Z",
    ),
    "DELETE  FROM s.t\r\nWHERE a IN (SELECT b FROM s.u)": ("S.T.A S.U S.U.B", "S.T"),
    "MERGE INTO s.t USING s.u ON (t.id = u.id) WHEN MATCHED THEN UPDATE SET a = b": (
        "S.U S.T.ID S.U.ID S.U.B",
        "S.T S.T.A",
    ),
    "CREATE TABLE s.v (id NUMBER(9, 2), note VARCHAR(80))": ("", "S.V S.V.ID S.V.NOTE"),
    "DROP TABLE s.t PURGE": ("", "S.T"),
    "SELECT a FROM s.t WHERE "
    + "id = 1 OR " * 3000
    + "last_one = 2": ("S.T S.T.A S.T.ID S.T.LAST_ONE", ""),
    "SELECT b FROM (SELECT a FROM s.t) x, s.u": ("S.T S.T.A S.U S.U.B", ""),
    "SELECT b FROM s.t x JOIN s.v y ON x.id = nvl(y.id, f(y.n, 1)), s.u": (
        "S.T S.V S.U S.U.B S.T.ID S.V.ID S.V.N",
        "",
    ),
    "INSERT ALL INTO s.t (id) VALUES (1) INTO own VALUES (2) SELECT b FROM s.u": (
        "S.U S.U.B",
        "S.T S.T.ID ANA.OWN ANA.OWN.C",
    ),
    "UPDATE s.t SET (id, a) = (SELECT id, b FROM s.u)": (
        "S.U S.U.ID S.U.B",
        "S.T S.T.ID S.T.A",
    ),
    "SELECT id FROM s.t UNION SELECT b FROM s.u": ("S.T S.T.ID S.U S.U.B", ""),
    'SELECT a FROM s."Pay Roll" WHERE "it\'s" = \'"\'': (
        "S.Pay~Roll S.Pay~Roll.A S.Pay~Roll.it's",
        "",
    ),
    "SELECT 1 FROM s.t x WHERE EXISTS (SELECT max(b) FROM s.u WHERE id = x.id AND b = (a))": (
        "S.T S.U S.U.B S.U.ID S.T.ID S.T.A",
        "",
    ),
    "SELECT sum(a) a, id total FROM s.t ORDER BY total": ("S.T S.T.A S.T.ID", ""),
    "CREATE TABLE s.v AS SELECT * FROM s.u": ("S.U S.U.ID S.U.B", "S.V"),
    "SELECT a FROM s.t WHERE id IN (SELECT": ("S.T S.T.A S.T.ID", ""),
    "SELECT 1 FROM TABLE(rows_of(3))": ("", ""),
    "REVOKE r1 FROM ana": ("", ""),
    "BEGIN s.t_api.post(1); END;": ("", ""),
    "": ("", ""),
    None: ("", ""),
}

UNRESOLVED_STATEMENTS = {
    'SELECT y.*, nowhere FROM "S"."T", s.u y',
    "SELECT a FROM s.t WHERE id IN (SELECT",
    "SELECT 1 FROM TABLE(rows_of(3))",
    "BEGIN s.t_api.post(1); END;",
}


def make_base_df(spark, statements):
    return frame(
        spark,
        BASE,
        [
            {"sessionid": n, "dbusername": "ANA", "sql_text": s}
            for n, s in enumerate(statements)
        ],
    )


def matched(spark, executions):
    """Learn templates from (account, timestamp, SQL text) tuples and match the same statements against them."""
    events = [
        make_event(n, time, dbusername=account, sql_text=text)
        for n, (account, time, text) in enumerate(executions)
    ]
    statements_df = templates.normalise_statements(frame(spark, BASE, events))
    return templates.match_templates(
        statements_df, templates.learn_templates(statements_df)
    )


def test_extracts_tables_and_columns_with_access_type(spark):
    dictionary_rows = [
        (*table.split("."), name)
        for table, names in COLUMNS_BY_TABLE.items()
        for name in names
    ]
    dictionary_df = frame(
        spark,
        COLUMN_DICTIONARY,
        [dict(zip(COLUMN_DICTIONARY.names, row)) for row in dictionary_rows],
    )
    actual = defaultdict(list)
    for row in extract_statement_objects(
        make_base_df(spark, EXPECTED_OBJECTS), dictionary_df
    ).collect():
        name_parts = tuple(
            filter(None, [row.owner_name, row.table_name, row.column_name])
        )
        assert row.in_dictionary == any(
            name_parts and entry[: len(name_parts)] == name_parts
            for entry in dictionary_rows
        )
        actual[row.sessionid, row.access].append(".".join(name_parts).replace(" ", "~"))
    for session_id, (statement, (expected_reads, expected_writes)) in enumerate(
        EXPECTED_OBJECTS.items()
    ):
        assert sorted(actual[session_id, "read"]) == sorted(
            expected_reads.split()
        ), statement
        assert sorted(actual[session_id, "write"]) == sorted(
            expected_writes.split()
        ), statement
        assert len(actual[session_id, "unresolved"]) == (
            statement in UNRESOLVED_STATEMENTS
        ), statement


def test_variable_tokens_become_wildcards_and_template_is_known_after_three_accounts(
    spark,
):
    texts = [
        f"alter user u{n} account {action}"
        for n in range(6)
        for action in ("lock", "UNLOCK ")
    ]
    texts += ["SELECT a FROM t WHERE id IN (1)"] * 200 + [
        f"SELECT c{n} FROM t WHERE id IN (:1, 2)" for n in range(3)
    ]
    texts += ["SELECT a FROM t WHERE 1 = 1", "", None]
    matched_df = matched(
        spark, [("ABC"[n % 3], at(n), text) for n, text in enumerate(texts)]
    )
    assert to_multiset(matched_df, "template", "is_known") == {
        ("ALTER USER <*> ACCOUNT LOCK", False): 3,
        ("ALTER USER <*> ACCOUNT LOCK", True): 3,
        ("ALTER USER <*> ACCOUNT UNLOCK", False): 3,
        ("ALTER USER <*> ACCOUNT UNLOCK", True): 3,
        ("SELECT <*> FROM T WHERE ID IN ( ? )", False): 3,
        ("SELECT <*> FROM T WHERE ID IN ( ? )", True): 200,
        ("SELECT A FROM T WHERE ? = ?", False): 1,
    }
    assert matched_df.filter("sessionid = 0").first().slot_values == "U0"


def test_injection_burst_stays_unknown_but_nightly_statement_is_known_after_a_week(
    spark,
):
    injections = [
        ("APP", at(n), "SELECT a FROM t WHERE id = 1 OR 1 = 1") for n in range(500)
    ]
    nightly_runs = [("BATCH", at(days=n), "TRUNCATE TABLE scratch") for n in range(9)]
    matched_df = matched(spark, injections + nightly_runs)
    assert to_multiset(matched_df, "dbusername", "is_known") == {
        ("APP", False): 500,
        ("BATCH", False): 7,
        ("BATCH", True): 2,
    }


def test_small_template_set_covers_holdout_statements(spark, data_root):
    statements_df = templates.normalise_statements(
        scan_base_store(Folder(spark, str(data_root / "sf0.01")))
    )
    templates_df = templates.learn_templates(
        statements_df.filter("day(event_timestamp) < 22")
    )
    holdout_counts = to_multiset(
        templates.match_templates(
            statements_df.filter("day(event_timestamp) >= 22"), templates_df
        ),
        "is_known",
    )
    assert templates_df.count() < 60
    assert holdout_counts[(True,)] > 0.98 * holdout_counts.total()


def test_search_matches_terms_literally_and_preserves_their_case(spark):
    base_df = make_base_df(spark, ["\U0001f642 a.A.a.a", "aXa", None])
    assert to_multiset(
        search_sql_text(base_df, ["A.a"]), "term", "first_position", "occurrences"
    ) == {("A.a", 3, 2): 1}
    with pytest.raises(ValueError):
        search_sql_text(base_df, [""])
