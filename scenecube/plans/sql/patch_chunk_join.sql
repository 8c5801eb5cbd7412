-- Chunks overlapped by each valid window, per band group.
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
georef AS (
  SELECT tile, band_group, min(ulx) AS ulx, min(xres) AS xres, min(uly) AS uly, min(yres) AS yres,
         min(height) AS height, min(width) AS width
  FROM geo WHERE tile IS NOT NULL GROUP BY tile, band_group
),
req AS (
  SELECT q.*, g.band_group, g.resolution, g.y_chunk, g.x_chunk
  FROM patch_requests q CROSS JOIN (SELECT DISTINCT band_group, resolution, y_chunk, x_chunk FROM band_layout) g
),
px AS (
  SELECT r.*, e.ulx, e.height, e.width,
         CAST(trunc((r.x1 - e.ulx) / e.xres) AS INTEGER) AS c1, CAST(trunc((r.y1 - e.uly) / e.yres) AS INTEGER) AS r1,
         CAST(trunc((r.x2 - e.ulx) / e.xres) AS INTEGER) AS c2, CAST(trunc((r.y2 - e.uly) / e.yres) AS INTEGER) AS r2
  FROM req r LEFT JOIN georef e ON e.tile = r.tile AND e.band_group = r.band_group
),
st AS (
  SELECT *, CASE WHEN ulx IS NULL THEN 'no_data'
                 WHEN x1 IS NOT NULL AND x2 IS NOT NULL AND y1 IS NOT NULL AND y2 IS NOT NULL AND x1 < x2 AND y2 < y1
                      AND 0 <= r1 AND r1 < r2 AND r2 <= height AND 0 <= c1 AND c1 < c2 AND c2 <= width THEN 'ok'
                 ELSE 'rejected' END AS status
  FROM px
),
windows AS (
  SELECT patch_id, tile, year, band_group, resolution, y_chunk, x_chunk, x1, y1, x2, y2, status,
         CASE WHEN status = 'ok' THEN r1 END AS row1, CASE WHEN status = 'ok' THEN r2 END AS row2,
         CASE WHEN status = 'ok' THEN c1 END AS col1, CASE WHEN status = 'ok' THEN c2 END AS col2
  FROM st
),
valid AS (
  SELECT w.* FROM windows w
  WHERE w.patch_id IN (SELECT patch_id FROM windows GROUP BY patch_id
                       HAVING count(*) FILTER (WHERE status = 'ok') = (SELECT count(DISTINCT band_group) FROM band_layout))
),
ok AS (SELECT * FROM windows WHERE status = 'ok'),
cyy AS (SELECT *, unnest(range(row1 // y_chunk, (row2 - 1) // y_chunk + 1)) AS cy FROM ok)
SELECT patch_id, band_group, CAST(cy AS INTEGER) AS cy, CAST(unnest(range(col1 // x_chunk, (col2 - 1) // x_chunk + 1)) AS INTEGER) AS cx
FROM cyy
