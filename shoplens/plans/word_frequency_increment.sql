-- Word-count mart after adding the words of reviews loaded since 2024-06-01.
WITH delta AS (
    SELECT goods_id, word, count(*)::BIGINT AS n
    FROM (
        SELECT goods_id, unnest(regexp_split_to_array(content, '[ \t\n\r\f\v]+')) AS word
        FROM reviews
        WHERE content IS NOT NULL AND goods_id IS NOT NULL AND created_at > TIMESTAMP '2024-06-01 00:00:00'
    )
    GROUP BY goods_id, word
)
SELECT coalesce(p.goods_id, d.goods_id) AS goods_id, coalesce(p.word, d.word) AS word,
       CASE WHEN p.goods_id IS NOT NULL THEN p.count + coalesce(d.n, 0) ELSE d.n END AS count
FROM word_counts_prior p FULL OUTER JOIN delta d ON p.goods_id = d.goods_id AND p.word = d.word
