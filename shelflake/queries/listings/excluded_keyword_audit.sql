WITH tried AS (
    SELECT brand, id, lower(concat(title, ' ', subtitle)) AS text,
           unnest(['sportswear', 'tshirt', 'drifit', 't-shirt', 'cap', 'shorts', 'short',
                   'jacket', 'hoodie', 'backpack', 'socks', 'trousers', 'bag']) AS keyword
    FROM raw_listings JOIN storefronts USING (brand)
    WHERE profile = 'feed' AND id <> ''
)
SELECT brand, keyword, count(*) AS listings, count(DISTINCT id) AS products,
       count(*) FILTER (NOT regexp_matches(text, '(^|[^a-z])' || keyword || '([^a-z]|$)')) AS inside_word_only
FROM tried
WHERE contains(text, keyword)
GROUP BY brand, keyword
