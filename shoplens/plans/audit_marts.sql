-- Rows of the stored marts that a full recount doesn't confirm.
WITH words AS (
    SELECT goods_id, word, count(*) AS n
    FROM (SELECT goods_id, unnest(regexp_split_to_array(content, '[ \t\n\r\f\v]+')) AS word FROM reviews WHERE goods_id IS NOT NULL)
    GROUP BY ALL
), sales AS (
    SELECT b.goods_id, category, sales, price_range FROM (
        SELECT goods_id, least(sale_price // 10000, 100) AS price_range, sales_in_recent_year AS sales,
               row_number() OVER (PARTITION BY goods_id, least(sale_price // 10000, 100)
                                  ORDER BY created_at DESC, sales_in_recent_year DESC) AS rn
        FROM snapshots WHERE goods_id IS NOT NULL AND sales_in_recent_year IS NOT NULL AND sale_price >= 0
    ) b JOIN products USING (goods_id) WHERE rn = 1
)
SELECT 'words' AS mart, coalesce(p.goods_id, w.goods_id) AS goods_id, coalesce(p.word, w.word) AS item,
       CASE WHEN p.goods_id IS NULL THEN 'missing' WHEN w.goods_id IS NULL THEN 'extra' ELSE 'differs' END AS issue,
       p.count AS stored, w.n AS expected
FROM word_counts_prior p FULL JOIN words w ON p.goods_id = w.goods_id AND p.word = w.word
WHERE p.goods_id IS NULL OR w.goods_id IS NULL OR p.count IS DISTINCT FROM w.n
UNION ALL
SELECT 'sales', coalesce(p.goods_id, s.goods_id), CAST(coalesce(p.price_range, s.price_range) AS VARCHAR),
       CASE WHEN p.goods_id IS NULL THEN 'missing' WHEN s.goods_id IS NULL THEN 'extra' ELSE 'differs' END, p.sales, s.sales
FROM band_sales_prior p FULL JOIN sales s ON p.goods_id = s.goods_id AND p.price_range = s.price_range
WHERE p.goods_id IS NULL OR s.goods_id IS NULL OR p.sales IS DISTINCT FROM s.sales OR p.category IS DISTINCT FROM s.category
