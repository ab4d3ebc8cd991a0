-- Per category and price band: product rows of the sales mart and their combined sales.
WITH banded AS (
    SELECT goods_id, sales_in_recent_year AS sales, created_at,
           CASE WHEN sale_price >= 1000000 THEN 100 ELSE CAST(sale_price // 10000 AS INTEGER) END AS price_range
    FROM snapshots
    WHERE goods_id IS NOT NULL AND sales_in_recent_year IS NOT NULL AND sale_price >= 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY goods_id, price_range ORDER BY created_at DESC, sales DESC) AS rn
    FROM banded
), mart AS (
    SELECT r.goods_id, p.category, r.sales, r.price_range
    FROM ranked r JOIN products p ON p.goods_id = r.goods_id
    WHERE r.rn = 1
)
SELECT category, price_range, count(*) AS products, sum(sales)::BIGINT AS total_sales
FROM mart GROUP BY category, price_range
