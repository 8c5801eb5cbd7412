-- Files per resolution in 50 equal bins over the pooled minimum and maximum size, empty bins included.
WITH f AS (SELECT key, max(size) AS size FROM storage_objects WHERE root = '/scratch/s2/cog' GROUP BY key),
r AS (
  SELECT '60m' AS resolution, size / 1048576.0 AS mib FROM f WHERE contains(key, 'B01_B09_B10')
  UNION ALL SELECT '10m', size / 1048576.0 FROM f WHERE contains(key, 'B02_B03_B04_B08')
  UNION ALL SELECT '20m', size / 1048576.0 FROM f WHERE contains(key, 'B05_B06_B07_B8A_B11_B12')
),
b AS (SELECT min(mib) AS lo, max(mib) AS hi FROM r),
e AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS elo,
             CASE WHEN hi = lo THEN 1.0 / 50 ELSE (hi - lo) / 50 END AS step, lo, hi FROM b),
c AS (
  SELECT resolution,
         CASE WHEN e.hi = e.lo THEN 25 ELSE least(49, CAST(floor((mib - e.lo) * 50 / (e.hi - e.lo)) AS INTEGER)) END AS bin,
         count(*) AS files
  FROM r, e GROUP BY ALL
),
g AS (SELECT resolution, CAST(bin AS INTEGER) AS bin FROM (VALUES ('60m'), ('10m'), ('20m')) v(resolution), range(50) t(bin))
SELECT g.resolution, g.bin, e.elo + g.bin * e.step AS bin_lo, e.elo + (g.bin + 1) * e.step AS bin_hi,
       CAST(coalesce(c.files, 0) AS BIGINT) AS files
FROM g CROSS JOIN e LEFT JOIN c ON c.resolution = g.resolution AND c.bin = g.bin
