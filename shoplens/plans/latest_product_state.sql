-- Every stored product with the values of its latest snapshot.
WITH s AS (
    SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY created_at DESC, mutable_goods_info_id DESC) AS rn
    FROM snapshots WHERE goods_id IS NOT NULL
)
SELECT p.goods_id, p.name, p.brand, p.category, p.regular_price, s.sale_price, s.views_in_recent_month,
       s.sales_in_recent_year, s.likes, s.star_rating, s.reviews, s.created_at AS snapshot_at
FROM products p LEFT JOIN s ON s.goods_id = p.goods_id AND s.rn = 1
