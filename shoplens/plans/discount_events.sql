-- Runs of consecutive load days each product sold below its regular price, with start, end, days and deepest discount.
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY goods_id, CAST(created_at AS DATE)
                                     ORDER BY created_at DESC, mutable_goods_info_id DESC) AS rn
        FROM snapshots WHERE goods_id IS NOT NULL
    ) WHERE rn = 1
), days AS (
    SELECT d.goods_id, CAST(d.created_at AS DATE) AS day, d.sale_price, p.regular_price,
           row_number() OVER (PARTITION BY d.goods_id ORDER BY CAST(d.created_at AS DATE)) AS seq
    FROM d JOIN products p ON p.goods_id = d.goods_id
    WHERE p.regular_price > 0
), off AS (
    SELECT *, seq - row_number() OVER (PARTITION BY goods_id ORDER BY day) AS island
    FROM days WHERE sale_price < regular_price
)
SELECT goods_id, min(day) AS start_day, max(day) AS end_day, count(*) AS days,
       max(1.0 - CAST(sale_price AS DOUBLE) / CAST(regular_price AS DOUBLE)) AS deepest_discount
FROM off GROUP BY goods_id, island
