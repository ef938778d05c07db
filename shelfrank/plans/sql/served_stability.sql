-- The stability index of the served scores: of each week against the first, and of each day of the
-- experiment against the impressions outside it.
-- uses: served_scores
WITH observed AS (
    SELECT 'week' AS series, date_trunc('week', shown_date)::DATE AS period, score,
           period = min(period) OVER () AS is_baseline
    FROM served_scores
    UNION ALL
    SELECT 'day', if(arm IS NULL, NULL, shown_date), score, arm IS NULL FROM served_scores
), deciles AS (
    SELECT series, len(sorted) AS baseline_size,
           [sorted[place // 10 + 1] + place % 10 / 10
                * (sorted[(place + 9) // 10 + 1] - sorted[place // 10 + 1])
            FOR place IN [(len(sorted) - 1) * tenth FOR tenth IN range(11)]] AS edges
    FROM (SELECT series, list(score ORDER BY score) AS sorted
          FROM observed WHERE is_baseline GROUP BY series)
), placed AS (
    SELECT series, period, is_baseline,
           len([edge FOR edge IN edges[2:10] IF edge <= score]) AS bucket
    FROM observed JOIN deciles USING (series)
    WHERE score BETWEEN edges[1] - 1e-5 AND edges[11] + 1e-5
), shares AS (
    SELECT series, period, score_count,
           (coalesce(in_baseline, 0) + 1e-4) / (baseline_size + 1e-3) AS b,
           (coalesce(in_period, 0) + 1e-4) / (score_count + 1e-3) AS t
    FROM (SELECT series, period, count(*) AS score_count, unnest(range(10)) AS bucket
          FROM observed WHERE period IS NOT NULL GROUP BY series, period)
    LEFT JOIN deciles USING (series)
    LEFT JOIN (SELECT series, bucket, count(*) AS in_baseline
               FROM placed WHERE is_baseline GROUP BY ALL) USING (series, bucket)
    LEFT JOIN (SELECT series, period, bucket, count(*) AS in_period
               FROM placed GROUP BY ALL) USING (series, period, bucket)
)
SELECT series, period, score_count, sum((t - b) * ln(t / b)) AS psi,
       CASE WHEN psi < 0.10 THEN 'HEALTHY' WHEN psi < 0.25 THEN 'WARNING'
            WHEN psi >= 0.25 THEN 'ALERT' END AS status
FROM shares
GROUP BY series, period, score_count
