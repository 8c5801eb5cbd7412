-- Planes of each band group stacked per product and chunk in band_idx order.
WITH img AS (
  SELECT DISTINCT ON (r.product, r.band) r.product, r.band, r.crs, r.transform, r.height, r.width, r.pixels, r.path,
         l.band_group, l.band_idx, l.y_chunk, l.x_chunk, l.time_chunk,
         NULLIF(substr(split_part(r.product, '_', 6), 2), '') AS tile,
         try_strptime(split_part(r.product, '_', 3), '%Y%m%dT%H%M%S') AS sensing_time
  FROM band_rasters r JOIN band_layout l ON l.band = r.band
),
gsize AS (SELECT band_group, count(*) AS size, min(time_chunk) AS time_chunk FROM band_layout GROUP BY band_group),
pl_y AS (SELECT *, unnest(range(0, (height + y_chunk - 1) // y_chunk)) AS cy FROM img),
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
SELECT p.product, p.band_group, p.cy, p.cx, list(p.band ORDER BY p.band_idx) AS bands,
       CAST(count(*) AS INTEGER) AS n_bands, min(p.h) AS h, min(p.w) AS w,
       flatten(list(p.pixels ORDER BY p.band_idx)) AS pixels, count(*) = min(s.size) AS complete
FROM pl p JOIN gsize s ON s.band_group = p.band_group GROUP BY p.product, p.band_group, p.cy, p.cx
