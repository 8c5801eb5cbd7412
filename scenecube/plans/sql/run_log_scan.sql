-- One row per run, storage, format and logged repeat of each run's latest log snapshot.
WITH a AS (SELECT run_id, written_at, tile, year, unnest(map_entries(results)) AS st FROM run_logs),
b AS (SELECT run_id, written_at, tile, year, st.key AS storage, unnest(map_entries(st.value)) AS fm FROM a),
c AS (SELECT run_id, written_at, tile, year, storage, fm.key AS format, fm.value.durations AS durations FROM b),
n AS (SELECT r.run_id, r.written_at, coalesce(sum(len(c.durations)), 0) AS n
      FROM (SELECT DISTINCT run_id, written_at FROM run_logs) r
      LEFT JOIN c ON c.run_id = r.run_id AND c.written_at = r.written_at GROUP BY ALL),
latest AS (SELECT run_id, written_at FROM n QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY written_at DESC, n DESC) = 1),
m AS (SELECT DISTINCT c.run_id, c.tile, c.year, c.storage, c.format, c.durations
      FROM c JOIN latest USING (run_id, written_at))
SELECT run_id, storage, format, CAST(generate_subscripts(durations, 1) AS INTEGER) AS repeat, tile, year,
       unnest(durations) AS duration
FROM m
