-- uses: head_items
WITH entries AS (
    SELECT arm, unnest(list_append([entry.item_id FOR entry IN recommendations], NULL)) AS item_id
    FROM (SELECT DISTINCT * FROM impressions WHERE arm IS NOT NULL)
), arms AS (
    SELECT arm, count(item_id) AS entry_count, count(DISTINCT item_rank) AS items_shown,
           items_shown / (SELECT nullif(count(*), 0) FROM head_items) AS coverage,
           count(item_id) FILTER (is_head IS NOT TRUE) / nullif(entry_count, 0) AS tail_share
    FROM entries LEFT JOIN head_items USING (item_id)
    GROUP BY arm
)
SELECT *,
       tail_share / nullif(max(tail_share) FILTER (arm = 'control') OVER (), 0) - 1 AS tail_change,
       coalesce(tail_change < -0.10, false) AS tail_breach
FROM arms
