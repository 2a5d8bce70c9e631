-- The dictionary's column names for the audit trail.
SELECT column_name FROM column_dictionary WHERE table_name = 'UNIFIED_AUDIT_TRAIL'
