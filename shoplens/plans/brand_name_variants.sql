-- Brand strings that differ from another only in case or surrounding whitespace.
WITH b AS (
    SELECT brand, lower(regexp_replace(brand, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS normalized, count(*) AS products
    FROM products WHERE brand IS NOT NULL GROUP BY brand
), v AS (SELECT normalized, count(*) AS variants FROM b GROUP BY normalized HAVING count(*) >= 2)
SELECT b.brand, b.normalized, b.products, v.variants FROM b JOIN v USING (normalized)
