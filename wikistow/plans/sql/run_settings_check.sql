-- Setting problems per run, each issue at most once.
WITH s AS (
  SELECT run_id, api_url,
         coalesce(namespaces, CASE WHEN from_config_file THEN []::INTEGER[] ELSE [0] END) AS ns,
         coalesce(page_limit, CASE WHEN from_config_file THEN 0 ELSE 100 END) AS page_limit,
         CASE WHEN user_agent IS NULL OR user_agent = '' THEN NULL ELSE user_agent END AS user_agent
  FROM archive_runs),
e AS (SELECT run_id, unnest(ns) AS n FROM s)
SELECT run_id, 'no_namespaces' AS issue FROM s WHERE len(ns) = 0
UNION ALL
SELECT DISTINCT run_id, 'unknown_namespace' FROM e
  WHERE n IS NULL OR n NOT IN (SELECT namespace FROM wiki_namespaces)
UNION ALL
SELECT run_id, 'repeated_namespace' FROM s WHERE len(list_distinct(ns)) < len(ns)
UNION ALL
SELECT run_id, 'one_batch_limit' FROM s WHERE page_limit <= 0
UNION ALL
SELECT run_id, 'no_user_agent' FROM s WHERE user_agent IS NULL
UNION ALL
SELECT run_id, 'api_url_whitespace' FROM s WHERE regexp_matches(api_url, '^\s|\s$')
