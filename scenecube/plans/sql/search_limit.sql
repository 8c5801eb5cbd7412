-- The first 1000 items of each tile-day window by datetime, then href (nulls last), then item id.
WITH s AS (
  SELECT DISTINCT item_id, properties.tileId AS tile,
         timezone('UTC', try_cast(properties.datetime AS TIMESTAMPTZ)) AS datetime,
         assets.PRODUCT.alternate.s3.href AS href
  FROM catalog_items
  WHERE collection = 'SENTINEL-2' AND properties.processingLevel = 'S2MSI1C' AND properties.tileId IS NOT NULL
), w AS (
  SELECT tile, date_trunc('day', datetime) AS window_start, item_id,
         CAST(row_number() OVER (PARTITION BY tile, date_trunc('day', datetime)
                                 ORDER BY datetime, href NULLS LAST, item_id) AS INTEGER) AS rank
  FROM s WHERE datetime >= TIMESTAMP '2019-01-01' AND datetime < TIMESTAMP '2025-01-01'
)
SELECT tile, window_start, item_id, rank FROM w WHERE rank <= 1000
