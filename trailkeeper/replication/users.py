"""Loading the service's users table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.times import time_literal
from trailkeeper.layouts import USER_MAX_LENGTHS
from trailkeeper.operators.columns import first_violation, split_rejected
from trailkeeper.operators.ordering import number_rows
from trailkeeper.sources.replicas import Target, scan_replica
from trailkeeper.sources.table import Table


def append_with_defaults(
    new_users: DataFrame,
    users: Target,
    quarantine: Table,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append users with auto-incremented IDs, filling null `created_at` with `load_time` (default: now).

    Rows whose name or email is null or too long are quarantined. Returns the appended rows.
    """
    checks = {f"{name} is null": F.isnull(name) for name in USER_MAX_LENGTHS}
    checks |= {
        f"{name} is too long": F.length(name) > max_length
        for name, max_length in USER_MAX_LENGTHS.items()
    }
    accepted, rejected = split_rejected(new_users, first_violation(checks))
    quarantine.append(rejected)

    max_id = F.coalesce(scan_replica(users).agg(F.max("id")).scalar(), F.lit(0))
    created_at = F.coalesce("created_at", time_literal(load_time or datetime.now()))
    numbered = number_rows(accepted, [], "position")
    return users.append(
        numbered.withColumns(
            {"id": max_id + F.col("position"), "created_at": created_at}
        )
    )
