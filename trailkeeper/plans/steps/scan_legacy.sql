-- The legacy trail.
SELECT * FROM legacy_trail
