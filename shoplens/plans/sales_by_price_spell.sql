-- Runs of one sale price per product, with the change of trailing-year sales during each.
WITH d AS (
    SELECT goods_id, created_at, sale_price, sales_in_recent_year AS sales FROM (
        SELECT *, row_number() OVER (PARTITION BY goods_id, CAST(created_at AS DATE)
                                     ORDER BY created_at DESC, mutable_goods_info_id DESC) AS rn
        FROM snapshots WHERE goods_id IS NOT NULL
    ) WHERE rn = 1
), r AS (
    SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY created_at)
              - row_number() OVER (PARTITION BY goods_id, sale_price ORDER BY created_at) AS run FROM d
), s AS (
    SELECT goods_id, sale_price, min(created_at) AS started_at, max(created_at) AS last_at, count(*) AS observations,
           count(sales) AS known, arg_min(sales, created_at) FILTER (sales IS NOT NULL) AS first_sales,
           arg_max(sales, created_at) FILTER (sales IS NOT NULL) AS last_sales,
           CAST(max(created_at) FILTER (sales IS NOT NULL) AS DATE) - CAST(min(created_at) FILTER (sales IS NOT NULL) AS DATE) AS days
    FROM r GROUP BY goods_id, sale_price, run
)
SELECT goods_id, started_at, last_at, sale_price, observations,
       CASE WHEN known > 1 THEN last_sales - first_sales END AS sales_gain,
       CASE WHEN known > 1 THEN (last_sales - first_sales) / CAST(days AS DOUBLE) END AS per_day
FROM s
