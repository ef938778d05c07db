-- uses: user_activity
SELECT user_id, (('0x' || sha256(user_id || ':rerank_v2')[1:8])::BIGINT % 100)::INT AS bucket,
       if(bucket < 5, 'treatment', 'control') AS canary_arm,
       if(bucket < 50, 'treatment', 'control') AS full_arm
FROM user_activity
WHERE event_count <= 500
