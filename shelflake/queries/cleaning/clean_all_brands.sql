WITH judged AS (
    SELECT *, CASE WHEN profile IS NULL THEN 'rejected' WHEN NOT has_id THEN 'missing_id'
                   WHEN is_clothing THEN 'excluded' ELSE 'kept' END AS fate
    FROM @parsed_listings@
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY brand, snapshot_date, id, fate ORDER BY row_id) AS place FROM judged
)
SELECT brand, snapshot_date, coalesce(any_value(profile), 'unsupported') AS profile,
       count(*) AS rows_in,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'missing_id') AS missing_id,
       count(*) FILTER (fate = 'excluded') AS excluded,
       count(*) FILTER (fate = 'kept' AND place > 1) AS duplicates,
       count(*) FILTER (fate = 'kept' AND place = 1) AS rows_out
FROM ranked
GROUP BY brand, snapshot_date
