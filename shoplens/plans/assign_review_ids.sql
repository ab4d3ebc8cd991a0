-- 60-bit id of every stored review text: its MD5's first 15 hex digits as an integer.
SELECT review_id, goods_id, ('0x' || substr(md5(content), 1, 15))::BIGINT AS new_id
FROM reviews
