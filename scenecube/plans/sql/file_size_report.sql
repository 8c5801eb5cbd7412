-- Per layout root and resolution: files, mean size, the root's pooled bounds and the 50 bin counts.
WITH f AS (SELECT root, key, max(size) AS size FROM storage_objects
           WHERE root IN ('/scratch/s2/cog', '/scratch/s2/zarr') GROUP BY root, key),
r AS (
  SELECT root, '60m' AS resolution, size / 1048576.0 AS mib FROM f WHERE contains(key, 'B01_B09_B10')
  UNION ALL SELECT root, '10m', size / 1048576.0 FROM f WHERE contains(key, 'B02_B03_B04_B08')
  UNION ALL SELECT root, '20m', size / 1048576.0 FROM f WHERE contains(key, 'B05_B06_B07_B8A_B11_B12')
),
b AS (SELECT root, min(mib) AS lo, max(mib) AS hi FROM r GROUP BY root),
x AS (
  SELECT r.root, r.resolution, r.mib, b.lo, b.hi,
         CASE WHEN b.hi = b.lo THEN 25 ELSE least(49, CAST(floor((r.mib - b.lo) * 50 / (b.hi - b.lo)) AS INTEGER)) END AS bin
  FROM r JOIN b USING (root)
),
s AS (SELECT root, resolution, count(*) AS files, avg(mib) AS mean_mib, min(lo) AS lo_mib, min(hi) AS hi_mib
      FROM x GROUP BY root, resolution),
c AS (SELECT root, resolution, bin, count(*) AS n FROM x GROUP BY ALL),
g AS (SELECT s.root, s.resolution, CAST(t.bin AS INTEGER) AS bin FROM s, range(50) t(bin)),
h AS (SELECT g.root, g.resolution, list(CAST(coalesce(c.n, 0) AS BIGINT) ORDER BY g.bin) AS counts
      FROM g LEFT JOIN c ON c.root = g.root AND c.resolution = g.resolution AND c.bin = g.bin
      GROUP BY g.root, g.resolution)
SELECT s.root, s.resolution, s.files, s.mean_mib, s.lo_mib, s.hi_mib, h.counts
FROM s JOIN h USING (root, resolution)
