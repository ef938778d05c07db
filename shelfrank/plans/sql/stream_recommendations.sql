-- uses: serve_recommendations
SELECT request_id, rank, user_id, item_id, score, fallback_used FROM serve_recommendations
