WITH ranked AS (
    SELECT candidate_id, user_id, coalesce(als_score, 0) AS score, pow(2, relevance) - 1 AS gain,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id) AS rank,
           row_number() OVER (PARTITION BY user_id ORDER BY relevance DESC) AS best_rank
    FROM graded_candidates
), ideals AS (
    SELECT user_id, sum(gain / log2(best_rank + 1)) AS ideal FROM ranked GROUP BY user_id
), pairs AS (
    SELECT better.candidate_id AS winner, worse.candidate_id AS loser,
           1 / (1 + exp(better.score - worse.score)) AS rho,
           (better.gain - worse.gain) / ideal
               * abs(1 / log2(better.rank + 1) - 1 / log2(worse.rank + 1)) AS change
    FROM ranked AS better
    JOIN ranked AS worse ON better.user_id = worse.user_id AND better.gain > worse.gain
    JOIN ideals ON ideals.user_id = better.user_id
), pulls AS (
    SELECT unnest([winner, loser]) AS candidate_id, unnest([1, -1]) AS direction, rho, change
    FROM pairs
)
SELECT candidate_id, user_id, rank::INT AS rank,
       coalesce(sum(direction * rho * change), 0) AS gradient,
       coalesce(sum(rho * (1 - rho) * change), 0) AS curvature
FROM ranked LEFT JOIN pulls USING (candidate_id)
GROUP BY ALL
