-- Products whose price band differs between first and latest observation, with the number of moves.
WITH s AS (
    SELECT goods_id, created_at, mutable_goods_info_id,
           CASE WHEN sale_price >= 1000000 THEN 100 ELSE CAST(sale_price // 10000 AS INTEGER) END AS band
    FROM snapshots WHERE goods_id IS NOT NULL AND sale_price >= 0
), o AS (
    SELECT *, lag(band) OVER (PARTITION BY goods_id ORDER BY created_at, mutable_goods_info_id) AS prev,
           row_number() OVER (PARTITION BY goods_id ORDER BY created_at, mutable_goods_info_id) AS r1,
           row_number() OVER (PARTITION BY goods_id ORDER BY created_at DESC, mutable_goods_info_id DESC) AS r2
    FROM s
), g AS (
    SELECT goods_id, max(CASE WHEN r1 = 1 THEN band END) AS from_band, max(CASE WHEN r2 = 1 THEN band END) AS to_band,
           max(CASE WHEN r1 = 1 THEN created_at END) AS first_at, max(CASE WHEN r2 = 1 THEN created_at END) AS last_at,
           sum(CASE WHEN prev IS NOT NULL AND prev <> band THEN 1 ELSE 0 END)::BIGINT AS moves
    FROM o GROUP BY goods_id
)
SELECT * FROM g WHERE from_band <> to_band
