WITH offered AS (
    SELECT *, unnest(sizes) AS size_label
    FROM (
        SELECT *, lead(seen) OVER timeline AS next_seen, lead(sizes) OVER timeline AS next_sizes
        FROM @sized_facts@
        WINDOW timeline AS (PARTITION BY brand, id ORDER BY dwid)
    )
)
SELECT gone.brand, gone.id, gone.size_label, gone.next_seen AS out_on, min(back.seen) AS back_on,
       CAST(back_on - out_on AS INTEGER) AS days_out
FROM offered gone LEFT JOIN offered back
    ON gone.brand = back.brand AND gone.id = back.id AND gone.size_label = back.size_label AND back.seen > gone.seen
WHERE NOT list_contains(gone.next_sizes, gone.size_label)
GROUP BY gone.brand, gone.id, gone.size_label, gone.next_seen
