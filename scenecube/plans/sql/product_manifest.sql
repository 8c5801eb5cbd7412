-- Source objects of the Level-1C items of tile 35VLH over 2019 to 2024, destined for /scratch/s2/safe.
WITH items AS (
  SELECT DISTINCT item_id, trim(assets.PRODUCT.alternate.s3.href, '/') AS h
  FROM catalog_items
  WHERE collection = 'SENTINEL-2' AND properties.processingLevel = 'S2MSI1C' AND properties.tileId = '35VLH'
    AND try_cast(properties.datetime AS TIMESTAMPTZ) >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND try_cast(properties.datetime AS TIMESTAMPTZ) < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND assets.PRODUCT.alternate.s3.href IS NOT NULL
), ip AS (
  SELECT item_id, split_part(h, '/', 1) AS bucket, substr(h, strpos(h, '/') + 1) AS prefix
  FROM items WHERE contains(h, '/')
), files AS (SELECT root, key, max(size) AS size FROM storage_objects GROUP BY root, key)
SELECT ip.item_id, ip.bucket, f.key, f.size, '/scratch/s2/safe/' || f.key AS dest_path
FROM ip JOIN files f ON f.root = 's3://' || ip.bucket AND starts_with(f.key, ip.prefix || '/')
WHERE ip.prefix <> ''
