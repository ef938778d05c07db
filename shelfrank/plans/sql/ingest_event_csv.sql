WITH lines AS (
    SELECT line_id, regexp_replace(raw_line, '\r$', '') AS line FROM event_lines
), split AS (
    SELECT line_id,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){5}') AS well_formed,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM lines
    WHERE line NOT IN ('', 'timestamp,visitorid,event,itemid,transactionid')
), checked AS (
    SELECT line_id, fields,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN list_bool_or([NOT regexp_full_match(fields[i], '-?[0-9]{1,18}')
                                   FOR i IN [1, 2, 4, 5]]) THEN 'bad_number'
                WHEN fields[1] IS NULL OR fields[2] IS NULL OR fields[4] IS NULL THEN 'missing_key'
                ELSE 'ok' END AS status,
           if(status = 'ok', fields, NULL) AS kept
    FROM split
)
SELECT line_id, status, kept[1]::BIGINT AS timestamp_ms, kept[2]::BIGINT AS visitorid,
       kept[3] AS event, kept[4]::BIGINT AS itemid, kept[5]::BIGINT AS transactionid
FROM checked
