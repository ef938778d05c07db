-- The stability index of each feature and, last, of the score, between earlier and later users.
-- uses: ranked_candidates, drift_windows, ranker_features
WITH observed AS NOT MATERIALIZED (
    SELECT is_baseline, unnest(range(1, 16)) AS number, unnest(measures) AS value
    FROM (
        SELECT is_baseline,
               [*COLUMNS(* EXCLUDE (user_id, item_id, label, rank, score, is_baseline))]::DOUBLE[]
                   AS measures
        FROM ranked_candidates JOIN drift_windows USING (user_id, item_id)
    )
), deciles AS (
    SELECT number,
           [sorted[place // 10 + 1] + place % 10 / 10
                * (sorted[(place + 9) // 10 + 1] - sorted[place // 10 + 1])
            FOR place IN [(len(sorted) - 1) * tenth FOR tenth IN range(11)]] AS edges
    FROM (SELECT number, list(value ORDER BY value) AS sorted
          FROM observed WHERE is_baseline GROUP BY number)
), counts AS (
    SELECT number,
           if(value BETWEEN edges[1] - 1e-5 AND edges[11] + 1e-5,
              len([edge FOR edge IN edges[2:10] IF edge <= value]), NULL) AS bucket,
           is_baseline::INT AS in_baseline, (NOT is_baseline)::INT AS in_target
    FROM observed LEFT JOIN deciles USING (number)
    UNION ALL
    SELECT number, unnest(range(10)), 0, 0 FROM range(1, 16) AS t(number)
), shares AS (
    SELECT number, bucket,
           (sum(sum(in_baseline)) OVER (PARTITION BY number))::BIGINT AS baseline_count,
           (sum(sum(in_target)) OVER (PARTITION BY number))::BIGINT AS target_count,
           (sum(in_baseline) + 1e-4) / (baseline_count + 1e-3) AS b,
           (sum(in_target) + 1e-4) / (target_count + 1e-3) AS t
    FROM counts
    GROUP BY number, bucket
)
SELECT coalesce(feature, 'pred_score') AS feature, baseline_count, target_count,
       sum((t - b) * ln(t / b)) FILTER (bucket >= 0 AND baseline_count * target_count > 0) AS psi,
       CASE WHEN psi < 0.10 THEN 'HEALTHY' WHEN psi < 0.25 THEN 'WARNING'
            WHEN psi >= 0.25 THEN 'ALERT' END AS status
FROM shares LEFT JOIN ranker_features USING (number)
GROUP BY ranker_features.feature, baseline_count, target_count
