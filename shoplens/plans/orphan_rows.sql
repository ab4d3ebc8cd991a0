-- Stored reviews and snapshots pointing at products missing from the product table.
SELECT 'review' AS source, CAST(review_id AS VARCHAR) AS row_id, goods_id FROM reviews r
WHERE goods_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.goods_id = r.goods_id)
UNION ALL
SELECT 'snapshot', mutable_goods_info_id, goods_id FROM snapshots s
WHERE goods_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.goods_id = s.goods_id)
