-- Per category: products, share sold below regular price, mean discount of current states.
WITH s AS (
    SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY created_at DESC, mutable_goods_info_id DESC) AS rn
    FROM snapshots WHERE goods_id IS NOT NULL
), state AS (
    SELECT p.goods_id, p.name, p.brand, p.category, p.regular_price, s.sale_price, s.views_in_recent_month,
           s.sales_in_recent_year, s.likes, s.star_rating, s.reviews, s.created_at AS snapshot_at
    FROM products p LEFT JOIN s ON s.goods_id = p.goods_id AND s.rn = 1
)
SELECT category, count(*) AS products,
       avg(CASE WHEN sale_price < regular_price THEN 1.0 ELSE 0.0 END) AS discounted_share,
       avg(1.0 - CAST(sale_price AS DOUBLE) / CAST(regular_price AS DOUBLE)) AS avg_discount
FROM state WHERE sale_price IS NOT NULL AND regular_price > 0 GROUP BY category
