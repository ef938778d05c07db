-- The leaf that each candidate reaches in each tree of the stored ranker.
-- uses: build_ranking_dataset, ranker_features
WITH RECURSIVE inputs AS (
    SELECT user_id, item_id, [*COLUMNS(* EXCLUDE (user_id, item_id, label))]::DOUBLE[] AS features
    FROM build_ranking_dataset
), walk AS (
    SELECT user_id, item_id, node_id FROM inputs, ranker_nodes WHERE node_depth = 0
    UNION ALL
    SELECT user_id, item_id, if(features[number] <= threshold, left_id, right_id)
    FROM walk
    JOIN ranker_nodes USING (node_id)
    JOIN ranker_features USING (feature)
    JOIN inputs USING (user_id, item_id)
)
SELECT user_id, item_id, tree_id, leaf_value
FROM walk JOIN ranker_nodes USING (node_id)
WHERE is_leaf
