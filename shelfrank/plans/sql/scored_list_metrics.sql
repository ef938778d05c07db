WITH ranked AS (
    SELECT user_id, row_number() OVER list AS rank,
           sum((relevance > 0)::INT) OVER list AS hits_so_far,
           relevance > 0 AND rank <= 10 AS is_hit
    FROM graded_candidates
    WINDOW list AS (PARTITION BY user_id ORDER BY als_score DESC NULLS LAST, candidate_id)
)
SELECT user_id, count(*) FILTER (is_hit) AS hits,
       coalesce(max(1 / rank) FILTER (is_hit), 0) AS mrr_at_10,
       coalesce(avg(hits_so_far / rank) FILTER (is_hit), 0) AS ap_at_10
FROM ranked
GROUP BY user_id
