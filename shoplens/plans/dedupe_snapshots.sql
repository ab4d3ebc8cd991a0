-- One snapshot per product and load day (latest reload, ties to the greatest id); NULL products kept.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY goods_id, CAST(created_at AS DATE)
                                 ORDER BY created_at DESC, mutable_goods_info_id DESC) AS rn
    FROM snapshots WHERE goods_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * FROM snapshots WHERE goods_id IS NULL
