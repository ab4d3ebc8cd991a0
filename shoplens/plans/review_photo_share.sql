-- Stored reviews per product and how many carry a real photo address.
SELECT goods_id, count(*) AS reviews,
       sum(CASE WHEN main_thumbnail_url IS NOT NULL
                 AND upper(regexp_replace(main_thumbnail_url, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <> 'NULL'
                 AND regexp_replace(main_thumbnail_url, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' THEN 1 ELSE 0 END)::BIGINT AS with_photo,
       with_photo / count(*) AS photo_share
FROM reviews WHERE goods_id IS NOT NULL GROUP BY goods_id
