-- The audited events.
SELECT * FROM unified_trail
