-- 10,000-won band of every snapshot's sale price; negative prices have no band.
SELECT mutable_goods_info_id, sale_price,
       CASE WHEN sale_price < 0 THEN NULL
            WHEN sale_price >= 1000000 THEN 100
            ELSE CAST(sale_price // 10000 AS INTEGER) END AS price_range
FROM snapshots
