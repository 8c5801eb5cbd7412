-- The cube after every scene was replaced by its newest version: the places are those of the lowest names.
WITH img AS (
  SELECT DISTINCT ON (r.product, r.band) r.product, r.band, r.height, r.width, r.pixels, l.band_group, l.y_chunk, l.x_chunk,
         NULLIF(substr(split_part(r.product, '_', 6), 2), '') AS tile,
         try_strptime(split_part(r.product, '_', 3), '%Y%m%dT%H%M%S') AS sensing_time
  FROM (SELECT * FROM band_rasters UNION ALL SELECT * FROM raster_arrivals) r JOIN band_layout l ON l.band = r.band
),
versions AS (
  SELECT product, band_group, tile, sensing_time, CAST(year(sensing_time) AS INTEGER) AS year,
         regexp_replace(product, '\.SAFE$', '') AS stem
  FROM img i WHERE tile IS NOT NULL AND sensing_time IS NOT NULL GROUP BY product, band_group, tile, sensing_time
  HAVING count(*) = (SELECT count(*) FROM band_layout l WHERE l.band_group = i.band_group)
),
scenes AS (
  SELECT tile, year, band_group, sensing_time, min(product) AS previous_product,
         arg_max(product, (split_part(stem, '_', 4), split_part(stem, '_', 7), product)) AS product
  FROM versions GROUP BY ALL
),
placed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY tile, year, band_group ORDER BY sensing_time) - 1 AS INTEGER) AS time_idx FROM scenes
),
stored AS (
  SELECT i.*, p.year, p.previous_product, p.time_idx FROM img i JOIN placed p ON p.product = i.product AND p.band_group = i.band_group
),
rows_cut AS (SELECT *, CAST(unnest(range(0, (height + y_chunk - 1) // y_chunk)) AS INTEGER) AS cy FROM stored),
cut AS (SELECT *, CAST(unnest(range(0, (width + x_chunk - 1) // x_chunk)) AS INTEGER) AS cx FROM rows_cut),
sized AS (
  SELECT *, CAST(least(height - cy * y_chunk, y_chunk) AS INTEGER) AS h, CAST(least(width - cx * x_chunk, x_chunk) AS INTEGER) AS w FROM cut
)
SELECT tile, year, band_group, sensing_time, band, cy, cx, product, previous_product, time_idx, h, w,
       flatten(list_transform(range(cy * y_chunk, cy * y_chunk + h),
               lambda r: list_slice(pixels, r * width + cx * x_chunk + 1, r * width + cx * x_chunk + w))) AS pixels
FROM sized
