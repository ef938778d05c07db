SELECT arm, make_timestamp(epoch_us(shown_at))::DATE AS shown_date, entry.score
FROM (SELECT *, unnest(recommendations) AS entry FROM (SELECT DISTINCT * FROM impressions))
WHERE entry.score IS NOT NULL
