-- For each product folder of the mirror and each layout band, its image in the first granule, or null.
WITH k AS (
  SELECT DISTINCT key,
         regexp_extract(key, '^(Sentinel-2/MSI/L1C/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+\.SAFE)/', 1) AS folder
  FROM storage_objects WHERE root = '/scratch/s2/safe'
), kk AS (
  SELECT key, folder, substr(key, length(folder) + 2) AS rest FROM k WHERE folder <> ''
), g AS (
  SELECT folder, min(regexp_extract(rest, '^GRANULE/([^/]+)/.+', 1)) AS granule
  FROM kk WHERE regexp_matches(rest, '^GRANULE/[^/]+/.+') GROUP BY folder
), img AS (
  SELECT kk.folder, kk.key, regexp_extract(kk.rest, '^GRANULE/[^/]+/IMG_DATA/([^/]+)$', 1) AS name
  FROM kk JOIN g ON g.folder = kk.folder AND starts_with(kk.rest, 'GRANULE/' || g.granule || '/IMG_DATA/')
), prod AS (SELECT DISTINCT folder, regexp_extract(folder, '([^/]+)$', 1) AS product FROM kk)
SELECT prod.product, l.band, l.band_group, l.band_idx,
       (SELECT '/scratch/s2/safe/' || min(img.key) FROM img
        WHERE img.folder = prod.folder AND ends_with(img.name, l.band || '.jp2')) AS path
FROM prod CROSS JOIN band_layout l
