-- Stored reviews per product and load day.
SELECT goods_id, CAST(created_at AS DATE) AS day, count(*)::BIGINT AS reviews
FROM reviews WHERE goods_id IS NOT NULL GROUP BY ALL
