-- The cube of products arriving before 2022-01-01 with the later arrivals appended after it.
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
late AS (SELECT i.* FROM img i JOIN arrival a USING (product) WHERE a.arrived >= TIMESTAMPTZ '2022-01-01 00:00:00+00'),
win_groups AS (
  SELECT i.product, i.band_group, i.tile, i.sensing_time, count(DISTINCT i.band) AS n
  FROM early i WHERE i.tile IS NOT NULL AND i.sensing_time IS NOT NULL GROUP BY ALL
), win AS (
  SELECT g.product, g.band_group, g.tile, g.sensing_time, CAST(year(g.sensing_time) AS INTEGER) AS year
  FROM win_groups g JOIN gsize s ON s.band_group = g.band_group
  WHERE g.n = s.size
  QUALIFY row_number() OVER (PARTITION BY g.tile, g.band_group, g.sensing_time ORDER BY product COLLATE "C") = 1
),
times AS (
  SELECT w.*, CAST(row_number() OVER (PARTITION BY w.tile, w.year, w.band_group ORDER BY w.sensing_time) - 1 AS INTEGER) AS time_idx
  FROM win w
),
lw_groups AS (
  SELECT i.product, i.band_group, i.tile, i.sensing_time, count(DISTINCT i.band) AS n
  FROM late i WHERE i.tile IS NOT NULL AND i.sensing_time IS NOT NULL GROUP BY ALL
), lw AS (
  SELECT g.product, g.band_group, g.tile, g.sensing_time, CAST(year(g.sensing_time) AS INTEGER) AS year
  FROM lw_groups g JOIN gsize s ON s.band_group = g.band_group
  WHERE g.n = s.size
  QUALIFY row_number() OVER (PARTITION BY g.tile, g.band_group, g.sensing_time ORDER BY product COLLATE "C") = 1
),
base AS (SELECT tile, year, band_group, count(*) AS n FROM times GROUP BY ALL),
newt AS (
  SELECT l.*, CAST(coalesce(b.n, 0) + row_number() OVER (PARTITION BY l.tile, l.year, l.band_group ORDER BY l.sensing_time) - 1 AS INTEGER) AS time_idx
  FROM lw l LEFT JOIN base b ON b.tile = l.tile AND b.year = l.year AND b.band_group = l.band_group
  WHERE NOT EXISTS (SELECT 1 FROM times t WHERE t.tile = l.tile AND t.band_group = l.band_group AND t.sensing_time = l.sensing_time)
),
allt AS (SELECT product, band_group, tile, sensing_time, year, time_idx FROM times
         UNION ALL SELECT product, band_group, tile, sensing_time, year, time_idx FROM newt),
ci AS (
  SELECT i.*, t.year, t.time_idx, CAST(t.time_idx // s.time_chunk AS INTEGER) AS ct
  FROM img i JOIN allt t ON t.product = i.product AND t.band_group = i.band_group JOIN gsize s ON s.band_group = i.band_group
),
pl_y AS (SELECT *, unnest(range(0, (height + y_chunk - 1) // y_chunk)) AS cy FROM ci),
pl_xy AS (SELECT *, unnest(range(0, (width + x_chunk - 1) // x_chunk)) AS cx FROM pl_y),
pl_b AS (
  SELECT *, CAST(cy * y_chunk AS INTEGER) AS row0, CAST(cx * x_chunk AS INTEGER) AS col0,
         CAST(least(height, (cy + 1) * y_chunk) - cy * y_chunk AS INTEGER) AS h,
         CAST(least(width, (cx + 1) * x_chunk) - cx * x_chunk AS INTEGER) AS w
  FROM pl_xy
), pl AS (
  SELECT * REPLACE (CAST(cy AS INTEGER) AS cy, CAST(cx AS INTEGER) AS cx,
         flatten(list_transform(range(row0, row0 + h),
                 lambda rr: list_slice(pixels, rr * width + col0 + 1, rr * width + col0 + w))) AS pixels)
  FROM pl_b
)
SELECT tile, year, band_group, sensing_time, band, cy, cx, product, time_idx, ct, h, w, pixels FROM pl
