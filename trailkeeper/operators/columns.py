"""Select, rename and validate columns to match a target schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailkeeper import layouts


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase every column name, leaving values unchanged."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def project_core(df: DataFrame) -> DataFrame:
    """Select the 20 core columns by name, regardless of case or position."""
    return lowercase_columns(df).select(*layouts.CORE_COLUMNS)


def drop_rank(df: DataFrame) -> DataFrame:
    """Drop the global rank `rn`, keeping the row number within the page, `rnum`."""
    return df.drop("rn")


def with_uuid(df: DataFrame) -> DataFrame:
    """Add a random version 4 UUID to each row. Materialize the result before relying on the values."""
    return df.withColumn("uuid", F.expr("uuid()"))


def select_layout(
    df: DataFrame, schema: StructType, also: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns of `schema` in order, followed by those in `also`. Raise if any is missing."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in schema.names if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"the rows have no column {', '.join(missing_columns)}")
    return df.to(StructType(schema.fields + [df.schema[name] for name in also]))


def pad_to_layout(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any `schema` columns missing from `df` as typed nulls."""
    missing_fields = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def column_names_array(names: Sequence[str]) -> Column:
    """Return the column names as a constant array."""
    return F.split(F.lit(",".join(names)), ",")


def unpivot_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` into rows containing the `keys`, the `column_name` and the `value` as a string."""
    cast_exprs = ", ".join(f"string(`{name}`)" for name in columns)
    exploded = df.selectExpr(
        *keys, f"posexplode(array({cast_exprs})) AS (_position, value)"
    )
    return exploded.select(
        *keys,
        column_names_array(columns)[F.col("_position")].alias("column_name"),
        "value",
    )


def first_violation(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true for the row, or null."""
    return F.coalesce(
        *(F.when(failed, name) for name, failed in checks.items()),
        F.lit(None).cast("string"),
    )


def first_overlong_column(df: DataFrame, max_lengths: Mapping[str, int]) -> Column:
    """Return the name of the first string column that exceeds its maximum length, or null."""
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name in max_lengths
    ]
    # Check the byte length first: it takes constant time, while counting characters scans the string.
    length_check = "octet_length(`{0}`) > {1} AND length(`{0}`) > {1}"
    return first_violation(
        {
            name: F.expr(length_check.format(name, max_lengths[name]))
            for name in string_columns
        }
    )


def split_rejected(
    df: DataFrame, reason: Column, reason_column: str = "reason"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows (null `reason`) and rejected rows, which get the reason in `reason_column`."""
    rejected = df.withColumn(reason_column, reason).filter(
        F.col(reason_column).isNotNull()
    )
    # Rejected rows are rare; rebalance them to avoid one tiny quarantine file per input partition.
    return df.filter(reason.isNull()), rejected.hint("rebalance", reason_column)


def split_overlong_rows(
    df: DataFrame, max_lengths: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows within `max_lengths` and rejected rows tagged with their `offending_column`."""
    return split_rejected(
        df, first_overlong_column(df, max_lengths), "offending_column"
    )


def conform(
    df: DataFrame, schema: StructType, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Cast to `schema` as a strict database would: an overlong string fails the job instead of being truncated."""
    typed = select_layout(df, schema)
    overlong_column = first_overlong_column(typed, max_lengths)
    message = F.concat(F.lit("value too long for column "), overlong_column)
    return typed.filter(F.assert_true(overlong_column.isNull(), message).isNull())
