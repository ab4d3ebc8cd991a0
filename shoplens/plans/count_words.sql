-- Per product (NULL included) and word: occurrences and the number of reviews containing it.
WITH w AS (
    SELECT review_id, goods_id, unnest(regexp_split_to_array(content, '[ \t\n\r\f\v]+')) AS word
    FROM reviews WHERE content IS NOT NULL
)
SELECT goods_id, word, count(*)::BIGINT AS count, count(DISTINCT review_id)::BIGINT AS reviews
FROM w GROUP BY goods_id, word
