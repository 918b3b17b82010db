-- The fact rows whose extra has a list of sizes.
SELECT brand, id, dwid, seen, price_sale, list_distinct(doc ->> '$.sizes[*]') AS sizes
FROM (SELECT *, CASE WHEN json_valid(extra) THEN extra END AS doc FROM @dated_facts@)
WHERE json_type(doc, '$.sizes') = 'ARRAY'
