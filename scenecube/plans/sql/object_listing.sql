-- Every file of the four storage roots once; repeats keep the latest modified, then the largest size.
SELECT root, key, arg_max(size, (modified, size)) AS size, max(modified) AT TIME ZONE 'UTC' AS modified
FROM storage_objects
WHERE root IN ('s3://l1c-products', '/scratch/s2/safe', '/scratch/s2/cog', '/scratch/s2/zarr')
GROUP BY root, key
