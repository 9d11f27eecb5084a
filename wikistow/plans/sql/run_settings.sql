-- Effective settings per run: defaults apply only without a config file.
SELECT run_id,
       coalesce(namespaces, CASE WHEN from_config_file THEN []::INTEGER[] ELSE [0] END) AS namespaces,
       coalesce(page_limit, CASE WHEN from_config_file THEN 0 ELSE 100 END)::INTEGER AS page_limit,
       coalesce(page_limit, CASE WHEN from_config_file THEN 0 ELSE 100 END) <= 0 AS one_batch,
       CASE WHEN user_agent IS NULL OR user_agent = '' THEN NULL ELSE user_agent END AS user_agent,
       api_url
FROM archive_runs
