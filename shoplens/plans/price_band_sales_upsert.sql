-- Stored sales mart after merging a fresh recount: fresh rows replace equal keys, other rows stay.
WITH banded AS (
    SELECT goods_id, sales_in_recent_year AS sales, created_at,
           CASE WHEN sale_price >= 1000000 THEN 100 ELSE CAST(sale_price // 10000 AS INTEGER) END AS price_range
    FROM snapshots
    WHERE goods_id IS NOT NULL AND sales_in_recent_year IS NOT NULL AND sale_price >= 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY goods_id, price_range ORDER BY created_at DESC, sales DESC) AS rn
    FROM banded
), fresh AS (
    SELECT r.goods_id, p.category, r.sales, r.price_range
    FROM ranked r JOIN products p ON p.goods_id = r.goods_id
    WHERE r.rn = 1
)
SELECT goods_id, category, sales, price_range FROM fresh
UNION ALL
SELECT b.goods_id, b.category, b.sales, b.price_range
FROM band_sales_prior b
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.goods_id = b.goods_id AND f.price_range = b.price_range)
