-- uses: graded_labels
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY retrieval_score DESC, item_id) AS rank
FROM graded_labels
