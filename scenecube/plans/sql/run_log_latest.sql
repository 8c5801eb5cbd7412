-- Snapshot count per run and the size of its latest snapshot.
WITH a AS (SELECT run_id, written_at, unnest(map_entries(results)) AS st FROM run_logs),
b AS (SELECT run_id, written_at, unnest(map_entries(st.value)) AS fm FROM a),
c AS (SELECT run_id, written_at, len(fm.value.durations) AS k FROM b),
s AS (SELECT r.run_id, r.written_at, coalesce(sum(c.k), 0) AS n, coalesce(max(c.k), 0) AS mx
      FROM (SELECT DISTINCT run_id, written_at FROM run_logs) r
      LEFT JOIN c ON c.run_id = r.run_id AND c.written_at = r.written_at GROUP BY ALL),
latest AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY written_at DESC, n DESC) = 1),
cnt AS (SELECT run_id, count(*) AS n_snapshots FROM run_logs GROUP BY run_id)
SELECT run_id, n_snapshots, timezone('UTC', latest.written_at) AS written_at, CAST(n AS BIGINT) AS n_measurements,
       CAST(mx AS INTEGER) AS max_repeats
FROM cnt JOIN latest USING (run_id)
