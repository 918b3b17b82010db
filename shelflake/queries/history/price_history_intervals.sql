WITH starts AS (
    SELECT *, row_number() OVER timeline AS row_no, count(*) OVER (PARTITION BY brand, id) AS row_count
    FROM @dated_facts@
    WINDOW timeline AS (PARTITION BY brand, id ORDER BY dwid)
    QUALIFY price_sale IS DISTINCT FROM lag(price_sale) OVER timeline
         OR price_original IS DISTINCT FROM lag(price_original) OVER timeline
)
SELECT brand, id, seen AS valid_from, lead(seen) OVER intervals AS valid_to, price_sale, price_original,
       coalesce(lead(row_no) OVER intervals, row_count + 1) - row_no AS days_seen
FROM starts
WINDOW intervals AS (PARTITION BY brand, id ORDER BY dwid)
