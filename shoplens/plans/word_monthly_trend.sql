-- Monthly occurrences of each non-empty review word and the products using it that month.
WITH w AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, goods_id,
           unnest(regexp_split_to_array(content, '[ \t\n\r\f\v]+')) AS word
    FROM reviews WHERE content IS NOT NULL
)
SELECT month, word, count(*)::BIGINT AS count, count(DISTINCT goods_id)::BIGINT AS products
FROM w WHERE word <> '' GROUP BY month, word
