-- Monthly price index per category over the products seen in two successive months of the category.
WITH d AS (
    SELECT s.goods_id, category, CAST(date_trunc('month', s.created_at) AS DATE) AS month, ln(sale_price) AS price FROM (
        SELECT *, row_number() OVER (PARTITION BY goods_id, CAST(created_at AS DATE)
                                     ORDER BY created_at DESC, mutable_goods_info_id DESC) AS rn FROM snapshots
    ) s JOIN products p ON s.goods_id = p.goods_id WHERE rn = 1 AND sale_price > 0
), m AS (
    SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY month) AS n
    FROM (SELECT category, month, goods_id, avg(price) AS price FROM d GROUP BY ALL)
), c AS (
    SELECT a.category, a.month, count(*) AS products, count(b.price) AS matched, avg(a.price - b.price) AS step
    FROM m a LEFT JOIN m b ON a.goods_id = b.goods_id AND a.n = b.n + 1 GROUP BY ALL
)
SELECT category, month, products, matched, exp(step) AS change,
       100 * exp(sum(coalesce(step, 0)) OVER (PARTITION BY category ORDER BY month)) AS price_index
FROM c
