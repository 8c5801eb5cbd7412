-- Level-1C items of the hot tile 35VLH with datetime in [2019-01-01, 2025-01-01).
SELECT DISTINCT item_id, timezone('UTC', try_cast(properties.datetime AS TIMESTAMPTZ)) AS datetime,
       assets.PRODUCT.alternate.s3.href AS href
FROM catalog_items
WHERE collection = 'SENTINEL-2' AND properties.processingLevel = 'S2MSI1C' AND properties.tileId = '35VLH'
  AND try_cast(properties.datetime AS TIMESTAMPTZ) >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
  AND try_cast(properties.datetime AS TIMESTAMPTZ) < TIMESTAMPTZ '2025-01-01 00:00:00+00'
