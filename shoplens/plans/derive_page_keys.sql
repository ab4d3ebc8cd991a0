-- Crawl day, product, review type and page number parsed from each archived page path.
WITH p AS (
    SELECT path, fetched_at,
           CAST(try_strptime(regexp_extract(path, '^product_detail/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]+)\.html$', 1),
                             '%Y-%m-%d') AS DATE) AS d,
           TRY_CAST(regexp_extract(path, '^product_detail/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]+)\.html$', 2) AS BIGINT) AS g
    FROM product_pages
), r AS (
    SELECT path, fetched_at,
           CAST(try_strptime(regexp_extract(path, '^product_review/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]+)/(style|photo|goods)/([0-9]+)\.html$', 1),
                             '%Y-%m-%d') AS DATE) AS d,
           TRY_CAST(regexp_extract(path, '^product_review/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]+)/(style|photo|goods)/([0-9]+)\.html$', 2) AS BIGINT) AS g,
           regexp_extract(path, '^product_review/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]+)/(style|photo|goods)/([0-9]+)\.html$', 3) AS t,
           TRY_CAST(regexp_extract(path, '^product_review/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]+)/(style|photo|goods)/([0-9]+)\.html$', 4) AS INTEGER) AS n
    FROM review_pages
)
SELECT 'product' AS source, path, fetched_at,
       CASE WHEN d IS NOT NULL AND g IS NOT NULL THEN d END AS crawl_date,
       CASE WHEN d IS NOT NULL AND g IS NOT NULL THEN g END AS goods_id,
       CAST(NULL AS VARCHAR) AS review_type, CAST(NULL AS INTEGER) AS page_num
FROM p
UNION ALL
SELECT 'review', path, fetched_at,
       CASE WHEN d IS NOT NULL AND g IS NOT NULL AND n IS NOT NULL THEN d END,
       CASE WHEN d IS NOT NULL AND g IS NOT NULL AND n IS NOT NULL THEN g END,
       CASE WHEN d IS NOT NULL AND g IS NOT NULL AND n IS NOT NULL THEN t END,
       CASE WHEN d IS NOT NULL AND g IS NOT NULL AND n IS NOT NULL THEN n END
FROM r
