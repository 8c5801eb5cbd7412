-- Every layout band image cut into chunk planes, with position, georeference and pixels.
WITH img AS (
  SELECT DISTINCT ON (r.product, r.band) r.product, r.band, r.crs, r.transform, r.height, r.width, r.pixels, r.path,
         l.band_group, l.band_idx, l.y_chunk, l.x_chunk, l.time_chunk,
         NULLIF(substr(split_part(r.product, '_', 6), 2), '') AS tile,
         try_strptime(split_part(r.product, '_', 3), '%Y%m%dT%H%M%S') AS sensing_time
  FROM band_rasters r JOIN band_layout l ON l.band = r.band
),
geo AS (
  SELECT *, CAST(nums[3] AS DOUBLE) AS ulx, CAST(nums[1] AS DOUBLE) AS xres,
         CAST(nums[6] AS DOUBLE) AS uly, CAST(nums[5] AS DOUBLE) AS yres
  FROM (SELECT *, regexp_extract_all(transform, '-?[0-9]+(?:\.[0-9]+)?') AS nums FROM img)
),
pl_y AS (SELECT *, unnest(range(0, (height + y_chunk - 1) // y_chunk)) AS cy FROM geo),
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
SELECT product, band, cy, cx, tile, sensing_time, band_group, band_idx, row0, col0, h, w, crs,
       ulx, xres, uly, yres, pixels
FROM pl
