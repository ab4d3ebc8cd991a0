-- Word-count mart: occurrences of each ASCII-whitespace-separated word per product.
SELECT goods_id, word, count(*)::BIGINT AS count
FROM (
    SELECT goods_id, unnest(regexp_split_to_array(content, '[ \t\n\r\f\v]+')) AS word
    FROM reviews WHERE content IS NOT NULL AND goods_id IS NOT NULL
)
GROUP BY goods_id, word
