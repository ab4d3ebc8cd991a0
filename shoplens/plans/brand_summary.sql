-- Per brand as stored: products, summed sales and likes, mean rating of current states.
WITH s AS (
    SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY created_at DESC, mutable_goods_info_id DESC) AS rn
    FROM snapshots WHERE goods_id IS NOT NULL
), state AS (
    SELECT p.goods_id, p.name, p.brand, p.category, p.regular_price, s.sale_price, s.views_in_recent_month,
           s.sales_in_recent_year, s.likes, s.star_rating, s.reviews, s.created_at AS snapshot_at
    FROM products p LEFT JOIN s ON s.goods_id = p.goods_id AND s.rn = 1
)
SELECT brand, count(*) AS products, sum(sales_in_recent_year)::BIGINT AS total_sales,
       sum(likes)::BIGINT AS total_likes, avg(CAST(star_rating AS DOUBLE)) AS avg_rating
FROM state GROUP BY brand
