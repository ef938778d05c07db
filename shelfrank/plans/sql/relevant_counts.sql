-- Each test user's number of relevant items, and the best DCG that ten places allow.
-- uses: ground_truth
SELECT DISTINCT user_id, relevant_items,
       list_sum([1 / log2(place + 2) FOR place IN range(least(relevant_items, 10))]) AS ideal
FROM ground_truth
