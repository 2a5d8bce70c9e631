-- Statements grouped by their text without literals.
WITH shaped AS (
    SELECT dbusername, event_timestamp,
        sql_text.replace(chr(0), '')
            .regexp_replace('''[^'']*''', '?', 'g')
            .regexp_replace('[0-9]+', '?', 'g')
            .regexp_replace('[\t-\r ]+', ' ', 'g')
            .trim(' ')
            .regexp_replace('\?[?, ]*\?', '?', 'g')
            .translate('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS shape
    FROM unified_base
)
SELECT shape, count(*) AS statement_count, count(DISTINCT dbusername) AS account_count,
    min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM shaped
WHERE shape <> ''
GROUP BY shape
