-- Position of each product folder within its day folder, and the per-scene key built from it.
WITH f AS (
  SELECT DISTINCT regexp_extract(key, '^(Sentinel-2/MSI/L1C/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+\.SAFE)/', 1) AS folder
  FROM storage_objects WHERE root = '/scratch/s2/safe'
), n AS (
  SELECT regexp_extract(folder, '([^/]+)$', 1) AS product,
         CAST(split_part(folder, '/', 4) AS INTEGER) AS year, CAST(split_part(folder, '/', 5) AS INTEGER) AS month,
         CAST(split_part(folder, '/', 6) AS INTEGER) AS day
  FROM f WHERE folder <> ''
), i AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month, day ORDER BY product COLLATE "C") - 1 AS INTEGER) AS item_index,
         NULLIF(substr(split_part(product, '_', 6), 2), '') AS tile, NULLIF(substr(product, 3, 1), '') AS platform
  FROM n
)
SELECT product, year, month, day, item_index,
       substr(tile, 1, 2) || '/' || substr(tile, 3, 1) || '/' || substr(tile, 4) || '/' || year || '/' || month || '/'
         || 'S2' || platform || '_' || tile || '_' || lpad(CAST(year AS VARCHAR), 4, '0') || lpad(CAST(month AS VARCHAR), 2, '0')
         || lpad(CAST(day AS VARCHAR), 2, '0') || '_' || item_index || '_L1C' AS scene_key
FROM i
