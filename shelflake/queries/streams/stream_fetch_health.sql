SELECT brand, time_bucket(INTERVAL 10 MINUTE, make_timestamp(epoch_us(fetched_at))) AS window_start,
       count(*) AS fetches,
       count(*) - count(status) AS timeouts,
       count(*) FILTER (status >= 400) AS errors,
       count(*) FILTER (status IN (403, 429)) AS blocked,
       CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes
FROM responses
GROUP BY brand, window_start
