WITH firsts AS (
    SELECT itemid AS item_id, trim(property_value, ' ') AS text, try_cast(text AS DOUBLE) AS number
    FROM item_properties
    WHERE property = 'categoryid' AND itemid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY seq) = 1
)
SELECT item_id,
       CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND abs(number) < 1e15
            THEN trunc(number)::BIGINT ELSE -1 END AS category_id
FROM firsts
