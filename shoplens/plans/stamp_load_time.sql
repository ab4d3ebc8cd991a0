-- Load timestamp without a clock: each product page's crawl day at midnight, and that day.
SELECT path, fetched_at, CAST(crawl_date AS TIMESTAMP) AS created_at, crawl_date AS load_date
FROM product_pages
