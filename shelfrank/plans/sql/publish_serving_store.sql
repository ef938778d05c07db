-- uses: score_candidates, popular_items
SELECT EXISTS (FROM ranker_nodes) AS ranker_loaded,
       (SELECT count(DISTINCT tree_id) FROM ranker_nodes) AS ranker_trees,
       count(*) AS candidate_rows, count(DISTINCT user_id) AS users_in_candidate_store,
       count(DISTINCT item_id) AS items_in_catalog,
       (SELECT count(*) FROM popular_items) AS popular_count,
       (SELECT count(*) FROM user_factors) AS user_vectors,
       (SELECT count(*) FROM item_factors) AS item_vectors,
       max(pred_score) AS max_score
FROM score_candidates
