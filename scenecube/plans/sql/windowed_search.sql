-- Level-1C items per tile and UTC day window over the years 2019 to 2024.
WITH s AS (
  SELECT DISTINCT item_id, properties.tileId AS tile,
         timezone('UTC', try_cast(properties.datetime AS TIMESTAMPTZ)) AS datetime
  FROM catalog_items
  WHERE collection = 'SENTINEL-2' AND properties.processingLevel = 'S2MSI1C' AND properties.tileId IS NOT NULL
)
SELECT tile, date_trunc('day', datetime) AS window_start, item_id, datetime
FROM s WHERE datetime >= TIMESTAMP '2019-01-01' AND datetime < TIMESTAMP '2025-01-01'
