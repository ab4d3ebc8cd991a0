-- The five best-selling products per category by trailing-year sales, ties by goods_id.
WITH s AS (
    SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY created_at DESC, mutable_goods_info_id DESC) AS rn
    FROM snapshots WHERE goods_id IS NOT NULL
), state AS (
    SELECT p.goods_id, p.name, p.brand, p.category, p.regular_price, s.sale_price, s.views_in_recent_month,
           s.sales_in_recent_year, s.likes, s.star_rating, s.reviews, s.created_at AS snapshot_at
    FROM products p LEFT JOIN s ON s.goods_id = p.goods_id AND s.rn = 1
)
SELECT category, CAST(rank AS INTEGER) AS rank, goods_id, sales FROM (
    SELECT category, goods_id, sales_in_recent_year AS sales,
           row_number() OVER (PARTITION BY category ORDER BY sales_in_recent_year DESC, goods_id ASC) AS rank
    FROM state WHERE sales_in_recent_year IS NOT NULL
) WHERE rank <= 5
