-- The legacy trail, numbered from the oldest.
SELECT *, row_number() OVER (ORDER BY extended_timestamp, entryid, e) AS rnum FROM legacy_trail e
