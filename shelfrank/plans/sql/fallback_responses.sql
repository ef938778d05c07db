-- The popular items for the valid requests of users without candidates.
-- uses: valid_requests, popular_items
SELECT request_id, rank, user_id, item_id, round_even(1 / rank * 10000, 0) / 10000 AS score
FROM valid_requests JOIN popular_items ON rank <= wanted
WHERE user_id NOT IN (SELECT user_id FROM candidate_pool)
