-- One row per saved catalog item with parsed time, href, bucket and product prefix.
WITH s AS (
  SELECT item_id, collection, properties.tileId AS tile, properties.processingLevel AS level,
         timezone('UTC', try_cast(properties.datetime AS TIMESTAMPTZ)) AS datetime,
         assets.PRODUCT.alternate.s3.href AS href, timezone('UTC', window_start) AS window_start
  FROM catalog_items
), t AS (SELECT *, trim(href, '/') AS h FROM s)
SELECT item_id, collection, tile, level, datetime, href,
       split_part(h, '/', 1) AS bucket,
       CASE WHEN contains(h, '/') THEN substr(h, strpos(h, '/') + 1) END AS prefix,
       window_start
FROM t
