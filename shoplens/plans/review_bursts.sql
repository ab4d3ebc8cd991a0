-- Per product and load day: reviews stored that day, the average over the previous 7 days, and the burst flag.
WITH daily AS (
    SELECT goods_id, CAST(created_at AS DATE) AS day, count(*) AS new_reviews
    FROM reviews WHERE goods_id IS NOT NULL GROUP BY ALL
), w AS (
    SELECT *, coalesce(sum(new_reviews) OVER (PARTITION BY goods_id ORDER BY day
                       RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 7.0 AS recent_average
    FROM daily
)
SELECT goods_id, day, new_reviews, recent_average, new_reviews >= 10 AND new_reviews > 3.0 * recent_average AS burst
FROM w
