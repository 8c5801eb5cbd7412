-- Product folders per tile in time order, then name; undated folders last.
WITH f AS (
  SELECT DISTINCT regexp_extract(key, '^(Sentinel-2/MSI/L1C/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+\.SAFE)/', 1) AS folder
  FROM storage_objects WHERE root = '/scratch/s2/safe'
), n AS (
  SELECT regexp_extract(folder, '([^/]+)$', 1) AS product FROM f WHERE folder <> ''
), t AS (
  SELECT NULLIF(substr(split_part(product, '_', 6), 2), '') AS tile, product,
         try_strptime(split_part(product, '_', 3), '%Y%m%dT%H%M%S') AS sensing_time
  FROM n
)
SELECT tile, product, sensing_time,
       CAST(row_number() OVER (PARTITION BY tile ORDER BY sensing_time NULLS LAST, product COLLATE "C") AS INTEGER) AS seq
FROM t
