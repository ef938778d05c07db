-- uses: train_events
SELECT user_id, count(seq) AS train_events, if(count(seq) <= 5, 'cold', 'warm') AS user_segment,
       CASE WHEN count(seq) <= 3 THEN 'cold' WHEN count(seq) <= 15 THEN 'moderate' ELSE 'power' END
           AS activity_band
FROM train_events FULL JOIN (SELECT DISTINCT user_id FROM candidate_pool) USING (user_id)
GROUP BY user_id
