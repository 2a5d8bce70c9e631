"""Schemas of the source tables and their replicas."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per audit event. Replication reads these 20 core columns.
TRAIL = _build_schema(
    audit_type=STRING,
    sessionid=BIGINT,
    os_username=STRING,
    userhost=STRING,
    terminal=STRING,
    instance_id=BIGINT,
    dbid=BIGINT,
    authentication_type=STRING,
    dbusername=STRING,
    client_program_name=STRING,
    entry_id=BIGINT,
    statement_id=BIGINT,
    event_timestamp=TIME,
    event_timestamp_utc=TIME,
    action_name=STRING,
    return_code=INT,
    os_process=STRING,
    transaction_id=STRING,
    scn=BIGINT,
    object_schema=STRING,
)
CORE_COLUMNS = tuple(TRAIL.names)
_CORE_TYPES = {field.name: field.dataType for field in TRAIL}

# The source has no primary key. This composite key identifies an event, using null-safe equality.
EVENT_KEY = ("sessionid", "entry_id", "event_timestamp")

# Joins an event to its SQL text in the base table. Null keys never match.
SQL_TEXT_JOIN_KEY = ("sessionid", "event_timestamp")

# The base table underlying the audit trail, which stores each event's SQL text.
BASE = _build_schema(
    sessionid=BIGINT,
    event_timestamp=TIME,
    audit_type=STRING,
    os_user=STRING,
    os_username=STRING,
    userhost=STRING,
    dbusername=STRING,
    action_name=STRING,
    sql_text=STRING,
)

LEGACY = _build_schema(
    username=STRING,
    userhost=STRING,
    obj_name=STRING,
    action=INT,
    action_name=STRING,
    priv_used=STRING,
    extended_timestamp=TIME,
    entryid=BIGINT,
)

# The 105 columns of a full audit record, in source order.
_WIDE_COLUMNS = """
    audit_type sessionid proxy_sessionid os_username userhost terminal instance_id dbid
    authentication_type dbusername dbproxy_username external_userid global_userid
    client_program_name dblink_info xs_user_name xs_sessionid entry_id statement_id
    event_timestamp event_timestamp_utc action_name return_code os_process transaction_id scn
    execution_id object_schema object_name sql_text sql_binds application_contexts
    client_identifier new_schema new_name object_edition system_privilege_used system_privilege
    audit_option object_privileges role target_user excluded_user excluded_schema excluded_object
    current_user additional_info unified_audit_policies fga_policy_name xs_inactivity_timeout
    xs_entity_type xs_target_principal_name xs_proxy_user_name xs_datasec_policy_name
    xs_schema_name xs_callback_event_type xs_package_name xs_procedure_name xs_enabled_role
    xs_cookie xs_ns_name xs_ns_attribute xs_ns_attribute_old_val xs_ns_attribute_new_val
    dv_action_code dv_action_name dv_extended_action_code dv_grantee dv_return_code
    dv_action_object_name dv_rule_set_name dv_comment dv_factor_context dv_object_status
    ols_policy_name ols_grantee ols_max_read_label ols_max_write_label ols_min_write_label
    ols_privileges_granted ols_program_unit_name ols_privileges_used ols_string_label
    ols_label_component_type ols_label_component_name ols_parent_group_name ols_old_value
    ols_new_value rman_session_recid rman_session_stamp rman_operation rman_object_type
    rman_device_type dp_text_parameters1 dp_boolean_parameters1 direct_path_num_columns_loaded
    rls_info ksacl_user_name ksacl_service_name ksacl_source_location protocol_session_id
    protocol_return_code protocol_action_name protocol_userhost protocol_message
""".split()
WIDE = _build_schema(**{name: _CORE_TYPES.get(name, STRING) for name in _WIDE_COLUMNS})

# The MySQL replica, loaded with a key check: identifiers are stored as strings and every row gets a UUID.
STRING_ID_COLUMNS = tuple(
    name for name, data_type in _CORE_TYPES.items() if data_type == BIGINT
)
MYSQL_REPLICA = _build_schema(
    **(_CORE_TYPES | dict.fromkeys(STRING_ID_COLUMNS, STRING)),
    rnum=INT,
    uuid=STRING,
    sql_text=STRING
)

# Maximum lengths, in characters, of the MySQL replica's string columns. `sql_text` has no declared limit.
MYSQL_MAX_LENGTHS = {
    field.name: 255 if field.name == "client_program_name" else 50
    for field in MYSQL_REPLICA
    if field.dataType == STRING and field.name != "sql_text"
}

# The largest `rnum` that fits in the MySQL replica's 32-bit column.
MYSQL_LAST_POSITION = 2**31 - 1

# Columns generated by replication. They are non-null in any replica that has them.
REQUIRED_COLUMNS = ("rn", "rnum", "uuid")

# The PostgreSQL replica, loaded by appending whole pages: source types, cleaned SQL text and both row numbers.
PG_REPLICA = _build_schema(**_CORE_TYPES, sql_text=STRING, rnum=BIGINT, rn=BIGINT)

# Raw polled rows: positional values alongside the column names reported by the source.
POLLED_ROWS = _build_schema(
    poll_id=BIGINT,
    polled_at=TIME,
    column_names=ArrayType(STRING),
    cells=ArrayType(STRING),
)

DUMP_LINES = _build_schema(line_id=BIGINT, line_text=STRING)
LOOKUP_REQUESTS = _build_schema(
    request_id=BIGINT, sessionid=BIGINT, event_time=STRING, uuid=STRING
)
COLUMN_DICTIONARY = _build_schema(
    owner_name=STRING, table_name=STRING, column_name=STRING, column_position=INT
)

# The audit trail's name in the column dictionary.
TRAIL_VIEW_NAME = "UNIFIED_AUDIT_TRAIL"

NEW_USERS = _build_schema(username=STRING, email=STRING, created_at=TIME)
USERS = _build_schema(id=BIGINT, username=STRING, email=STRING, created_at=TIME)

# The required columns of the users table, with their maximum lengths.
USER_MAX_LENGTHS = {"username": 255, "email": 255}

SCHEMAS_BY_TABLE = {
    "unified_trail": TRAIL,
    "unified_base": BASE,
    "legacy_trail": LEGACY,
    "wide_trail": WIDE,
    "mysql_replica": MYSQL_REPLICA,
    "pg_replica": PG_REPLICA,
    "pg_replica_later": PG_REPLICA,
    "polled_rows": POLLED_ROWS,
    "replica_dump": DUMP_LINES,
    "lookup_requests": LOOKUP_REQUESTS,
    "column_dictionary": COLUMN_DICTIONARY,
    "app_users": USERS,
    "new_users": NEW_USERS,
}
