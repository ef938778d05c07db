-- uses: graded_labels
SELECT coalesce(sum(size), 0)::BIGINT AS row_count, coalesce(sum(hits), 0)::BIGINT AS positives,
       sum(hits) / sum(size) AS positive_rate, count(*) AS user_count,
       (SELECT count(DISTINCT item_id) FROM candidate_pool) AS item_count,
       count(*) FILTER (hits > 0) AS users_with_positive, min(size) AS min_group_size,
       avg(size) AS mean_group_size, max(size) AS max_group_size
FROM (SELECT count(*) AS size, sum(label) AS hits FROM graded_labels GROUP BY user_id)
