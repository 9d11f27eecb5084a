-- Each run's effective namespace list as ordered rows, repeats kept.
WITH s AS (
  SELECT run_id, coalesce(namespaces, CASE WHEN from_config_file THEN []::INTEGER[] ELSE [0] END) AS ns
  FROM archive_runs)
SELECT run_id, (i - 1)::INTEGER AS ns_ord, ns[i]::INTEGER AS namespace
FROM s, range(1, len(ns) + 1) t(i)
