-- Likes at first and last observation per product and the gain per day.
WITH s AS (
    SELECT goods_id, created_at, likes,
           row_number() OVER (PARTITION BY goods_id ORDER BY created_at, mutable_goods_info_id) AS r1,
           row_number() OVER (PARTITION BY goods_id ORDER BY created_at DESC, mutable_goods_info_id DESC) AS r2,
           count(*) OVER (PARTITION BY goods_id) AS n
    FROM snapshots WHERE goods_id IS NOT NULL AND likes IS NOT NULL
), f AS (SELECT * FROM s WHERE r1 = 1 AND n >= 2), l AS (SELECT * FROM s WHERE r2 = 1 AND n >= 2)
SELECT f.goods_id, f.created_at AS first_at, l.created_at AS last_at, f.likes AS likes_first, l.likes AS likes_last,
       l.likes - f.likes AS likes_gain,
       CASE WHEN date_diff('day', CAST(f.created_at AS DATE), CAST(l.created_at AS DATE)) <> 0
            THEN (l.likes - f.likes) / date_diff('day', CAST(f.created_at AS DATE), CAST(l.created_at AS DATE)) END AS per_day
FROM f JOIN l ON f.goods_id = l.goods_id
