-- uses: user_activity
WITH placed AS (
    SELECT min(event_count) OVER () AS low, max(event_count) OVER () AS high,
           if(low = high, 1, least(floor(50 * ln(event_count / low) / ln(high / low)) + 1, 50))
               AS bin
    FROM user_activity
), bins AS (
    SELECT unnest(range(1, 51))::INT AS bin, low, high FROM (SELECT DISTINCT low, high FROM placed)
)
SELECT bin, low * pow(high / low, (bin - 1) / 50) AS lower_edge,
       low * pow(high / low, bin / 50) AS upper_edge,
       (SELECT count(*) FROM placed WHERE placed.bin = bins.bin) AS user_count
FROM bins
