-- Per tile, the earliest product with a tile document, its year and the extent it gives.
WITH t AS (
  SELECT product, NULLIF(substr(split_part(product, '_', 6), 2), '') AS tile,
         try_strptime(split_part(product, '_', 3), '%Y%m%dT%H%M%S') AS sensing_time,
         try_cast(regexp_extract(xml, '<Geoposition[^>]*>.*?<ULX>([^<]*)</ULX>', 1) AS BIGINT) AS ulx,
         try_cast(regexp_extract(xml, '<Geoposition[^>]*>.*?<ULY>([^<]*)</ULY>', 1) AS BIGINT) AS uly
  FROM product_xml WHERE kind = 'tile'
), f AS (
  SELECT * FROM t WHERE tile IS NOT NULL AND sensing_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tile ORDER BY sensing_time, product COLLATE "C") = 1
)
SELECT tile, product, CAST(year(sensing_time) AS INTEGER) AS year, ulx AS x1, uly AS y1,
       ulx + 109800 AS x2, uly - 109800 AS y2
FROM f
