-- Create, skip or append for each band group of the products arriving from 2022-01-01 against the cube of earlier arrivals.
WITH img AS (
  SELECT DISTINCT ON (r.product, r.band) r.product, r.band, r.crs, r.transform, r.height, r.width, r.pixels, r.path,
         l.band_group, l.band_idx, l.y_chunk, l.x_chunk, l.time_chunk,
         NULLIF(substr(split_part(r.product, '_', 6), 2), '') AS tile,
         try_strptime(split_part(r.product, '_', 3), '%Y%m%dT%H%M%S') AS sensing_time
  FROM band_rasters r JOIN band_layout l ON l.band = r.band
),
gsize AS (SELECT band_group, count(*) AS size, min(time_chunk) AS time_chunk FROM band_layout GROUP BY band_group),
arrival AS (SELECT product, min(modified) AS arrived FROM band_rasters GROUP BY product),
early AS (SELECT i.* FROM img i JOIN arrival a USING (product) WHERE a.arrived < TIMESTAMPTZ '2022-01-01 00:00:00+00'),
win_groups AS (
  SELECT i.product, i.band_group, i.tile, i.sensing_time, count(DISTINCT i.band) AS n
  FROM early i WHERE i.tile IS NOT NULL AND i.sensing_time IS NOT NULL GROUP BY ALL
), win AS (
  SELECT g.product, g.band_group, g.tile, g.sensing_time, CAST(year(g.sensing_time) AS INTEGER) AS year
  FROM win_groups g JOIN gsize s ON s.band_group = g.band_group
  WHERE g.n = s.size
  QUALIFY row_number() OVER (PARTITION BY g.tile, g.band_group, g.sensing_time ORDER BY product COLLATE "C") = 1
),
batch AS (
  SELECT DISTINCT i.product, i.band_group, i.tile, CAST(year(i.sensing_time) AS INTEGER) AS year, i.sensing_time
  FROM img i JOIN arrival a USING (product)
  WHERE a.arrived >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND i.tile IS NOT NULL AND i.sensing_time IS NOT NULL
), b2 AS (
  SELECT *, min(product COLLATE "C") OVER (PARTITION BY tile, band_group, sensing_time) AS first_product FROM batch
)
SELECT b.product, b.band_group, b.tile, b.year, b.sensing_time,
       CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.tile = b.tile AND w.band_group = b.band_group AND w.sensing_time = b.sensing_time)
                 OR b.product > b.first_product THEN 'skip'
            WHEN NOT EXISTS (SELECT 1 FROM win w WHERE w.tile = b.tile AND w.year = b.year AND w.band_group = b.band_group) THEN 'create'
            ELSE 'append' END AS action
FROM b2 b
