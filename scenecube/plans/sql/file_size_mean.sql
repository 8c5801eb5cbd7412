-- Files and mean size in MiB per resolution among the per-scene stacks.
WITH f AS (SELECT key, max(size) AS size FROM storage_objects WHERE root = '/scratch/s2/cog' GROUP BY key),
r AS (
  SELECT '60m' AS resolution, size FROM f WHERE contains(key, 'B01_B09_B10')
  UNION ALL SELECT '10m', size FROM f WHERE contains(key, 'B02_B03_B04_B08')
  UNION ALL SELECT '20m', size FROM f WHERE contains(key, 'B05_B06_B07_B8A_B11_B12')
)
SELECT resolution, count(*) AS files, avg(size / 1048576.0) AS mean_mib FROM r GROUP BY resolution
