-- uses: metrics_by_model, user_segments
SELECT *,
       ndcg_at_10 / nullif(
           max(ndcg_at_10) FILTER (model = 'popularity') OVER (PARTITION BY activity_band), 0
       ) AS ndcg_lift
FROM (
    SELECT model, coalesce(activity_band, 'all') AS activity_band, count(*) AS user_count,
           avg(ndcg) AS ndcg_at_10, avg(recall) AS recall_at_10,
           avg(average_precision) AS map_at_10, avg(reciprocal_rank) AS mrr_at_10
    FROM metrics_by_model JOIN user_segments USING (user_id)
    GROUP BY model, ROLLUP (user_segments.activity_band)
)
