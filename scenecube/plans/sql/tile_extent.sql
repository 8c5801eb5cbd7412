-- Upper-left corner of each tile from its tile documents, and the 109800 m extent.
WITH t AS (
  SELECT product, NULLIF(substr(split_part(product, '_', 6), 2), '') AS tile,
         try_strptime(split_part(product, '_', 3), '%Y%m%dT%H%M%S') AS sensing_time,
         try_cast(regexp_extract(xml, '<Geoposition[^>]*>.*?<ULX>([^<]*)</ULX>', 1) AS BIGINT) AS ulx,
         try_cast(regexp_extract(xml, '<Geoposition[^>]*>.*?<ULY>([^<]*)</ULY>', 1) AS BIGINT) AS uly
  FROM product_xml WHERE kind = 'tile'
)
SELECT tile, min(ulx) AS x1, min(uly) AS y1, min(ulx) + 109800 AS x2, min(uly) - 109800 AS y2
FROM t WHERE tile IS NOT NULL AND ulx IS NOT NULL AND uly IS NOT NULL GROUP BY tile
