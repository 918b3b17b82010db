-- Fact rows with the text that would be embedded for them.
SELECT id, dwid, title, subtitle,
       regexp_replace(concat(title, ' ', subtitle), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS embed_text
FROM fact_products
