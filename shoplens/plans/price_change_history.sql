-- Sale-price changes between consecutive load days per product.
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY goods_id, CAST(created_at AS DATE)
                                     ORDER BY created_at DESC, mutable_goods_info_id DESC) AS rn
        FROM snapshots WHERE goods_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT goods_id, created_at AS changed_at, old_price, sale_price AS new_price,
       CASE WHEN old_price <> 0 THEN 100.0 * (sale_price - old_price) / old_price END AS change_pct
FROM (SELECT goods_id, created_at, sale_price, lag(sale_price) OVER (PARTITION BY goods_id ORDER BY created_at) AS old_price FROM d)
WHERE old_price IS NOT NULL AND sale_price <> old_price
