-- The ranker's features in order.
SELECT feature, number
FROM unnest([
    'retrieval_score', 'user_total_events', 'user_views', 'user_cart_adds', 'user_transactions',
    'user_days_since_last_event', 'item_total_events', 'item_views', 'item_cart_adds',
    'item_transactions', 'item_unique_users', 'item_conversion_rate', 'item_days_since_last_event',
    'category_id'
]) WITH ORDINALITY AS t(feature, number)
