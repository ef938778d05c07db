-- Brute force: the dot product of every user with every item.
SELECT user_id, item_id,
       list_dot_product(users.factors::DOUBLE[], items.factors::DOUBLE[]) AS retrieval_score
FROM user_factors AS users, item_factors AS items
