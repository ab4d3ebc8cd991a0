-- Products first loaded per day and category, with distinct brands.
SELECT CAST(created_at AS DATE) AS day, category, count(*) AS products, count(DISTINCT brand) AS brands
FROM products GROUP BY ALL
