-- The base store.
SELECT * FROM unified_base
