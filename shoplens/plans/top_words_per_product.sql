-- The ten most frequent non-empty words per product, ties by word.
WITH c AS (
    SELECT goods_id, word, count(*)::BIGINT AS count
    FROM (
        SELECT goods_id, unnest(regexp_split_to_array(content, '[ \t\n\r\f\v]+')) AS word
        FROM reviews WHERE content IS NOT NULL AND goods_id IS NOT NULL
    )
    WHERE word <> ''
    GROUP BY goods_id, word
), r AS (
    SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY count DESC, word ASC) AS rank FROM c
)
SELECT goods_id, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 10
