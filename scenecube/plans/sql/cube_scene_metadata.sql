-- Metadata and no-data pixels of every stored scene.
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
doc AS (
  SELECT DISTINCT ON (product) product, xml FROM product_xml WHERE kind = 'product' ORDER BY product, modified DESC, path COLLATE "C" DESC
),
empty AS (
  SELECT product, band_group, sum(len(list_filter(pixels, lambda v: v = 0))) AS nodata FROM img GROUP BY ALL
)
SELECT t.tile, t.year, t.band_group, t.sensing_time, t.product, t.time_idx,
       TRY_CAST(rtrim(nullif(regexp_extract(xml, '<PRODUCT_START_TIME>([^<]*)<', 1), ''), 'Z') AS TIMESTAMP) AS start_time,
       nullif(regexp_extract(xml, '<SENSING_ORBIT_DIRECTION>([^<]*)<', 1), '') AS orbit_direction,
       nullif(regexp_extract(xml, '<PROCESSING_BASELINE>([^<]*)<', 1), '') AS baseline,
       TRY_CAST(nullif(regexp_extract(xml, '<Cloud_Coverage_Assessment>([^<]*)<', 1), '') AS DOUBLE) AS cloud_percent,
       CAST(e.nodata AS BIGINT) AS nodata_pixels
FROM times t JOIN empty e ON e.product = t.product AND e.band_group = t.band_group LEFT JOIN doc d ON d.product = t.product
