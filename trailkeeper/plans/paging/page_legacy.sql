-- Pages 1, 2 and 50 of the legacy trail. Ordering by the row `e` breaks ties by every column.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY extended_timestamp, entryid, e) AS rnum
    FROM legacy_trail e
)
SELECT ((rnum - 1) // 100 + 1)::INTEGER AS page_no, *
FROM numbered
WHERE page_no IN (1, 2, 50)
