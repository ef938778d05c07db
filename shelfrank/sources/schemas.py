"""Explicit schemas for the input tables. Jobs never rely on schema inference."""

SHOP_EVENTS = (
    "seq BIGINT, timestamp_ms BIGINT, visitorid BIGINT, event STRING, itemid BIGINT, "
    "transactionid BIGINT"
)
EVENT_LINES = "line_id BIGINT, file_name STRING, raw_line STRING"
ITEM_PROPERTIES = "seq BIGINT, timestamp_ms BIGINT, itemid BIGINT, property STRING, property_value STRING"
CANDIDATES = "user_id BIGINT, item_id BIGINT, retrieval_score DOUBLE"
USER_FACTORS = "user_id BIGINT, factors ARRAY<FLOAT>"
ITEM_FACTORS = "item_id BIGINT, factors ARRAY<FLOAT>"
RANKER_NODES = (
    "node_id BIGINT, tree_id BIGINT, node_depth INT, is_leaf BOOLEAN, feature STRING, "
    "threshold DOUBLE, left_id BIGINT, right_id BIGINT, leaf_value DOUBLE, gain DOUBLE, "
    "cover BIGINT"
)
# Rankers trained by this package also record each split's default direction for nulls.
TRAINED_NODES = f"{RANKER_NODES}, null_left BOOLEAN"
GRADED_CANDIDATES = (
    "candidate_id BIGINT, user_id BIGINT, item_id BIGINT, als_score DOUBLE, "
    "user_activity BIGINT, item_popularity BIGINT, interaction_recency DOUBLE, relevance INT"
)
RECOMMEND_REQUESTS = (
    "request_id BIGINT, requested_at TIMESTAMP, user_id BIGINT, top_k INT"
)
EXPLAIN_REQUESTS = (
    "request_id BIGINT, item_id BIGINT, score DOUBLE, category_id BIGINT, "
    "top_features ARRAY<STRING>, shopper_recent_categories ARRAY<BIGINT>"
)
IMPRESSIONS = (
    "impression_id BIGINT, shown_at TIMESTAMP, user_id BIGINT, session_id STRING, arm STRING, "
    "http_status INT, latency_ms DOUBLE, fallback_used BOOLEAN, "
    "recommendations ARRAY<STRUCT<item_id: BIGINT, score: DOUBLE>>"
)
IMPRESSION_ACTIONS = (
    "action_id BIGINT, acted_at TIMESTAMP, impression_id BIGINT, item_id BIGINT, "
    "action_type STRING, revenue DOUBLE"
)

INPUT_TABLES = {
    "shop_events": SHOP_EVENTS,
    "event_lines": EVENT_LINES,
    "item_properties": ITEM_PROPERTIES,
    "candidate_pool": CANDIDATES,
    "user_factors": USER_FACTORS,
    "item_factors": ITEM_FACTORS,
    "ranker_nodes": RANKER_NODES,
    "graded_candidates": GRADED_CANDIDATES,
    "recommend_requests": RECOMMEND_REQUESTS,
    "explain_requests": EXPLAIN_REQUESTS,
    "impressions": IMPRESSIONS,
    "impression_actions": IMPRESSION_ACTIONS,
}
