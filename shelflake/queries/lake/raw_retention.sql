SELECT object_key,
       CASE WHEN starts_with(object_key, 'raw/')
            THEN CAST(make_timestamp(epoch_us(created_at)) AS DATE) + 30 END AS expires_on,
       CASE WHEN expires_on IS NULL THEN 'exempt'
            WHEN expires_on <= DATE '2025-05-16' THEN 'expired' ELSE 'live' END AS state,
       strlen(body) AS size_bytes
FROM lake_objects
