-- Products without a snapshot in the 30 days before the newest snapshot overall.
WITH m AS (SELECT max(created_at) AS m FROM snapshots),
last AS (SELECT goods_id, max(created_at) AS last_seen FROM snapshots WHERE goods_id IS NOT NULL GROUP BY goods_id)
SELECT p.goods_id, l.last_seen,
       CAST(date_diff('day', CAST(l.last_seen AS DATE), CAST(m.m AS DATE)) AS INTEGER) AS days_since
FROM products p LEFT JOIN last l ON l.goods_id = p.goods_id, m
WHERE l.last_seen IS NULL OR l.last_seen < m.m - INTERVAL 30 DAY
