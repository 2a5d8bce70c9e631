"""Mine SQL templates, such as `SELECT <*> FROM <*> . <*> WHERE ID = ?`, and detect unmatched statements.

Literals and bind variables are masked as `?` beforehand. Statements with the same first word and the
same punctuation share a skeleton. A token position in a skeleton becomes a wildcard slot, `<*>`, if it has many
distinct values and none is dominant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.text import bare_statement
from trailkeeper.functions.times import event_day
from trailkeeper.functions.values import prevent_inlining
from trailkeeper.operators.joins import left_join_spread
from trailkeeper.operators.ordering import top_n_per_key
from trailkeeper.workspace import join_side, materialize, stage

SLOT = "<*>"

_WORD = r"[\p{L}\w$#]+"


def normalise_statements(base: DataFrame) -> DataFrame:
    """Normalise non-empty SQL text into a `statement` and its `digest` for template learning and matching."""
    statements = base.filter(F.col("sql_text") != "").select(
        "sessionid",
        "event_timestamp",
        "dbusername",
        bare_statement("sql_text").alias("statement"),
    )
    return statements.withColumn("digest", F.unhex(F.sha2("statement", 256)))


def learn_templates(
    statements: DataFrame,
    min_accounts: int = 3,
    min_days: int = 7,
    min_cardinality: int = 3,
    dominance_threshold: float = 0.9,
) -> DataFrame:
    """Return the established templates with their `skeleton`, `slots` and `known_since` timestamp.

    A template is established once used by `min_accounts` accounts or on `min_days` days. Repeated executions
    affect neither these thresholds nor slot detection, which counts tokens per distinct statement.
    """
    tokenised = materialize(
        _with_tokens(statements.groupBy("digest", "statement").count())
    )
    slots = (
        tokenised.select("skeleton", F.posexplode("tokens").alias("place", "token"))
        .groupBy("skeleton", "place", "token")
        .count()
        .groupBy("skeleton", "place")
        .agg(
            F.count("*").alias("variety"),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
        .filter(
            (F.col("variety") >= min_cardinality)
            & (F.col("top_share") < dominance_threshold)
        )
        .groupBy("skeleton")
        .agg(F.sort_array(F.collect_list("place")).alias("slots"))
    )
    templated = tokenised.join(join_side(slots), "skeleton", "left").withColumn(
        "template", _build_template()
    )
    templated = stage(
        templated.withColumn("shape", F.unhex(F.sha2("template", 256))).drop(
            "statement", "tokens"
        )
    )

    def get_threshold_times(column: Column, min_distinct: int) -> DataFrame:
        """Return the timestamp at which each template reached `min_distinct` distinct values of `column`."""
        first_seen = F.min("event_timestamp").alias("event_timestamp")
        usage = (
            statements.groupBy("digest", column.alias("witness"))
            .agg(first_seen)
            .dropna()
        )
        earliest = (
            usage.join(templated.select("digest", "shape"), "digest")
            .groupBy("shape", "witness")
            .agg(first_seen)
        )
        ranked = top_n_per_key(
            earliest, ["shape"], ["event_timestamp"], min_distinct, "place"
        )
        return ranked.filter(F.col("place") == min_distinct).select(
            "shape", "event_timestamp"
        )

    established = get_threshold_times(F.col("dbusername"), min_accounts).union(
        get_threshold_times(event_day(), min_days)
    )
    return (
        templated.groupBy("shape", "template", "skeleton", "slots")
        .agg(F.sum("count").alias("template_count"))
        .join(
            established.groupBy("shape").agg(
                F.min("event_timestamp").alias("known_since")
            ),
            "shape",
        )
        .drop("shape")
    )


def match_templates(statements: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each statement's `template`, `slot_values` and `is_known` (the template was established before it ran).

    Statements with a null timestamp are checked against all templates.
    """
    slot_values = F.filter(
        "tokens", lambda _, position: F.array_contains("slots", position)
    )
    matches = (
        _with_tokens(statements.select("digest", "statement").distinct())
        .join(templates.select("skeleton", "slots").distinct(), "skeleton", "left")
        .select(
            "digest",
            _build_template().alias("template"),
            F.array_join(slot_values, " ").alias("slot_values"),
        )
        .join(
            templates.select("template", "template_count", "known_since"),
            "template",
            "left",
        )
    )
    return left_join_spread(
        statements, join_side(matches, long_text=True), ["digest"]
    ).select(
        *statements.drop("digest").columns,
        "template",
        "slot_values",
        F.zeroifnull("template_count").alias("template_count"),
        F.expr("nvl(known_since < event_timestamp, known_since IS NOT NULL)").alias(
            "is_known"
        ),
    )


def _with_tokens(statements: DataFrame) -> DataFrame:
    """Add `tokens` and `skeleton`. The skeleton is hashed so that its size is independent of statement length."""
    tokens = F.regexp_extract_all("statement", F.lit(rf"{_WORD}|\S"), 0)
    skeleton_text = F.regexp_replace(F.array_join("tokens", " "), f" {_WORD}", " w")
    return statements.withColumn("tokens", prevent_inlining(tokens)).withColumn(
        "skeleton", F.md5(skeleton_text)
    )


def _build_template() -> Column:
    def mask_token(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("slots", position), SLOT).otherwise(token)

    return F.array_join(F.transform("tokens", mask_token), " ")
