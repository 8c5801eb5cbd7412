-- File count, bytes and empty files per storage root, each (root, key) once at its largest size.
WITH f AS (SELECT root, key, max(size) AS size FROM storage_objects GROUP BY root, key)
SELECT root, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes, sum(size) / 1073741824.0 AS gib,
       CAST(count(*) FILTER (WHERE size = 0) AS BIGINT) AS empty_files
FROM f GROUP BY root
