-- Reviews stored per product and load day, with the running total.
SELECT goods_id, day, new_reviews,
       sum(new_reviews) OVER (PARTITION BY goods_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total_reviews
FROM (SELECT goods_id, CAST(created_at AS DATE) AS day, count(*) AS new_reviews
      FROM reviews WHERE goods_id IS NOT NULL GROUP BY ALL)
