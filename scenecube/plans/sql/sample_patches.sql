-- 16 seeded 5100 m patches per tile on a 60 m grid: i, j = first 8 hex digits of md5('42:<tile>:<id>:x|y') mod 1746.
WITH t AS (
  SELECT product, NULLIF(substr(split_part(product, '_', 6), 2), '') AS tile,
         try_strptime(split_part(product, '_', 3), '%Y%m%dT%H%M%S') AS sensing_time,
         try_cast(regexp_extract(xml, '<Geoposition[^>]*>.*?<ULX>([^<]*)</ULX>', 1) AS BIGINT) AS ulx,
         try_cast(regexp_extract(xml, '<Geoposition[^>]*>.*?<ULY>([^<]*)</ULY>', 1) AS BIGINT) AS uly
  FROM product_xml WHERE kind = 'tile'
), c AS (
  SELECT tile, min(ulx) AS ulx, min(uly) AS uly FROM t
  WHERE tile IS NOT NULL AND ulx IS NOT NULL AND uly IS NOT NULL GROUP BY tile
), p AS (
  SELECT tile, ulx, uly, CAST(k AS BIGINT) AS patch_id,
         CAST(('0x' || substr(md5('42:' || tile || ':' || k || ':x'), 1, 8))::BIGINT % 1746 AS INTEGER) AS i,
         CAST(('0x' || substr(md5('42:' || tile || ':' || k || ':y'), 1, 8))::BIGINT % 1746 AS INTEGER) AS j
  FROM c, range(16) r(k)
)
SELECT tile, patch_id, i, j, ulx + 60 * i AS x1, uly - 60 * j AS y1, ulx + 60 * i + 5100 AS x2, uly - 60 * j - 5100 AS y2
FROM p
