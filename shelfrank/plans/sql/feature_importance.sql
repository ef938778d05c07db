-- uses: ranker_features
SELECT feature, count(node_id) AS split_count, coalesce(sum(gain), 0) AS total_gain
FROM ranker_features LEFT JOIN (SELECT * FROM ranker_nodes WHERE NOT is_leaf) USING (feature)
GROUP BY feature
