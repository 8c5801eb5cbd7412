-- Level-1C items per tile and UTC day, over all years between the earliest and the latest item.
WITH s AS (
  SELECT DISTINCT item_id, properties.tileId AS tile,
         timezone('UTC', try_cast(properties.datetime AS TIMESTAMPTZ)) AS datetime
  FROM catalog_items
  WHERE collection = 'SENTINEL-2' AND properties.processingLevel = 'S2MSI1C' AND properties.tileId IS NOT NULL
), days AS (
  SELECT unnest(generate_series(date_trunc('year', min(datetime)),
                                date_trunc('year', max(datetime)) + INTERVAL 1 YEAR - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day
  FROM s
)
SELECT t.tile, day AS window_start, day + INTERVAL 1 DAY AS window_end, count(DISTINCT item_id) AS n_items
FROM (SELECT DISTINCT tile FROM s) t CROSS JOIN days
LEFT JOIN s ON s.tile = t.tile AND date_trunc('day', s.datetime) = day
GROUP BY ALL
