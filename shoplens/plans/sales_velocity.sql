-- Rise of trailing-year sales per product since the previous load day, per day.
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY goods_id, CAST(created_at AS DATE)
                                     ORDER BY created_at DESC, mutable_goods_info_id DESC) AS rn
        FROM snapshots WHERE goods_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT goods_id, CAST(created_at AS DATE) AS day, sales_in_recent_year - prev_sales AS sales_gain,
       CAST(date_diff('day', CAST(prev_at AS DATE), CAST(created_at AS DATE)) AS INTEGER) AS gap_days,
       (sales_in_recent_year - prev_sales) / date_diff('day', CAST(prev_at AS DATE), CAST(created_at AS DATE)) AS per_day
FROM (SELECT goods_id, created_at, sales_in_recent_year,
             lag(sales_in_recent_year) OVER (PARTITION BY goods_id ORDER BY created_at) AS prev_sales,
             lag(created_at) OVER (PARTITION BY goods_id ORDER BY created_at) AS prev_at
      FROM d WHERE sales_in_recent_year IS NOT NULL)
WHERE prev_at IS NOT NULL
