-- Structural checks per archive over its central-directory entries.
SELECT archive, count(*) AS n_entries,
       CAST(count(*) FILTER (WHERE is_dir) AS BIGINT) AS n_dirs,
       CAST(count(*) FILTER (WHERE NOT is_dir AND file_size = 0) AS BIGINT) AS n_empty,
       CAST(count(*) FILTER (WHERE starts_with(member, '/') OR member = '..' OR starts_with(member, '../')
                              OR contains(member, '/../') OR ends_with(member, '/..')) AS BIGINT) AS n_unsafe,
       CAST(count(*) FILTER (WHERE regexp_matches(member, '[^\x00-\x7F]')) AS BIGINT) AS n_non_ascii,
       count(DISTINCT header_offset) = count(header_offset) AS offsets_unique,
       bool_or(is_dir) AS has_dirs
FROM archive_entries GROUP BY archive
