-- The cube recut into 24 by 24 pixel planes with time chunks twice as long.
WITH img AS (
  SELECT DISTINCT ON (r.product, r.band) r.product, r.band, r.crs, r.transform, r.height, r.width, r.pixels, r.path,
         l.band_group, l.band_idx, l.y_chunk, l.x_chunk, l.time_chunk,
         NULLIF(substr(split_part(r.product, '_', 6), 2), '') AS tile,
         try_strptime(split_part(r.product, '_', 3), '%Y%m%dT%H%M%S') AS sensing_time
  FROM band_rasters r JOIN band_layout l ON l.band = r.band
),
gsize AS (SELECT band_group, count(*) AS size, min(time_chunk) AS time_chunk FROM band_layout GROUP BY band_group),
win_groups AS (
  SELECT i.product, i.band_group, i.tile, i.sensing_time, count(DISTINCT i.band) AS n
  FROM img i WHERE i.tile IS NOT NULL AND i.sensing_time IS NOT NULL GROUP BY ALL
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
cube_img AS (
  SELECT i.*, t.year, t.time_idx, CAST(t.time_idx // s.time_chunk AS INTEGER) AS ct
  FROM img i JOIN times t ON t.product = i.product AND t.band_group = i.band_group
  JOIN gsize s ON s.band_group = i.band_group
),
pl_y AS (SELECT *, unnest(range(0, (height + 24 - 1) // 24)) AS cy FROM cube_img),
pl_xy AS (SELECT *, unnest(range(0, (width + 24 - 1) // 24)) AS cx FROM pl_y),
pl_b AS (
  SELECT *, CAST(cy * 24 AS INTEGER) AS row0, CAST(cx * 24 AS INTEGER) AS col0,
         CAST(least(height, (cy + 1) * 24) - cy * 24 AS INTEGER) AS h,
         CAST(least(width, (cx + 1) * 24) - cx * 24 AS INTEGER) AS w
  FROM pl_xy
), pl AS (
  SELECT * REPLACE (CAST(cy AS INTEGER) AS cy, CAST(cx AS INTEGER) AS cx,
         flatten(list_transform(range(row0, row0 + h),
                 lambda rr: list_slice(pixels, rr * width + col0 + 1, rr * width + col0 + w))) AS pixels)
  FROM pl_b
)
SELECT tile, sensing_time, band, cy, cx, band_group, time_idx, CAST(time_idx // (2 * time_chunk) AS INTEGER) AS ct,
       row0, col0, h, w, pixels
FROM pl
