-- One row per word occurrence of every review text, with its 0-based position.
SELECT review_id, goods_id, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS position, unnest(ws) AS word
FROM (SELECT review_id, goods_id, regexp_split_to_array(content, '[ \t\n\r\f\v]+') AS ws
      FROM reviews WHERE content IS NOT NULL)
