-- Products of the raster table lacking the image of one or more layout bands.
WITH p AS (SELECT DISTINCT product FROM band_rasters)
SELECT p.product, l.band, NULLIF(substr(split_part(p.product, '_', 6), 2), '') AS tile, l.band_group
FROM p CROSS JOIN band_layout l
WHERE NOT EXISTS (SELECT 1 FROM band_rasters r WHERE r.product = p.product AND r.band = l.band)
