-- Mean rating of the products whose reviews use a word, and of all other rated products.
WITH rated AS (
    SELECT goods_id, star_rating AS rating FROM (
        SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY created_at DESC, mutable_goods_info_id DESC) AS rn
        FROM snapshots WHERE goods_id IN (SELECT goods_id FROM products)
    ) WHERE rn = 1 AND star_rating IS NOT NULL
), used AS (
    SELECT DISTINCT goods_id, unnest(regexp_split_to_array(content, '[ \t\n\r\f\v]+')) AS word FROM reviews
)
SELECT word, count(*) AS products, CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating,
       CASE WHEN (SELECT count(*) FROM rated) > count(*)
            THEN CAST((SELECT sum(rating) FROM rated) - sum(rating) AS DOUBLE) / ((SELECT count(*) FROM rated) - count(*)) END AS other_rating
FROM used JOIN rated USING (goods_id) WHERE word <> '' GROUP BY word
