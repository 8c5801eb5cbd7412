-- Products sharing a tile and sensing second, and whether the cube keeps each (lowest name wins).
WITH p AS (
  SELECT DISTINCT product FROM band_rasters
), t AS (
  SELECT product, NULLIF(substr(split_part(product, '_', 6), 2), '') AS tile,
         try_strptime(split_part(product, '_', 3), '%Y%m%dT%H%M%S') AS sensing_time
  FROM p
), g AS (
  SELECT *, count(*) OVER (PARTITION BY tile, sensing_time) AS n_copies,
         min(product COLLATE "C") OVER (PARTITION BY tile, sensing_time) AS first_product
  FROM t WHERE tile IS NOT NULL AND sensing_time IS NOT NULL
)
SELECT product, tile, sensing_time, n_copies, product = first_product AS kept FROM g WHERE n_copies > 1
