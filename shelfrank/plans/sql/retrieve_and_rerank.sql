-- uses: retrieve_candidates, user_features, item_features, ranker_features
WITH RECURSIVE inputs AS (
    SELECT user_id, item_id, [*COLUMNS(* EXCLUDE (user_id, item_id, rank))]::DOUBLE[] AS features
    FROM retrieve_candidates
    LEFT JOIN user_features USING (user_id)
    LEFT JOIN item_features USING (item_id)
), walk AS (
    SELECT user_id, item_id, node_id FROM inputs, ranker_nodes WHERE node_depth = 0
    UNION ALL
    SELECT user_id, item_id, if(coalesce(features[number], 0) <= threshold, left_id, right_id)
    FROM walk
    JOIN ranker_nodes USING (node_id)
    JOIN ranker_features USING (feature)
    JOIN inputs USING (user_id, item_id)
), scored AS (
    SELECT user_id, item_id, retrieval_score,
           coalesce(sum(leaf_value) FILTER (is_leaf), retrieval_score) AS pred_score
    FROM retrieve_candidates
    LEFT JOIN walk USING (user_id, item_id)
    LEFT JOIN ranker_nodes USING (node_id)
    GROUP BY user_id, item_id, retrieval_score
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY pred_score DESC, item_id))::INT AS rank,
       item_id, retrieval_score, pred_score
FROM scored
QUALIFY rank <= 10
