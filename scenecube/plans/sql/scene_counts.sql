-- Product folders per tile and year of the product mirror.
WITH f AS (
  SELECT DISTINCT regexp_extract(key, '^(Sentinel-2/MSI/L1C/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+\.SAFE)/', 1) AS folder
  FROM storage_objects WHERE root = '/scratch/s2/safe'
)
SELECT NULLIF(substr(split_part(regexp_extract(folder, '([^/]+)$', 1), '_', 6), 2), '') AS tile,
       CAST(split_part(folder, '/', 4) AS INTEGER) AS year, count(*) AS n_products
FROM f WHERE folder <> '' GROUP BY ALL
