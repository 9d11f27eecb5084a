-- Requests, bytes received and transport failures per run over distinct landed responses.
WITH l AS (SELECT DISTINCT response_id, run_id, status, body FROM listing_responses),
     r AS (SELECT DISTINCT response_id, run_id, status, body FROM revision_responses),
     lc AS (SELECT run_id, count(*) AS n, sum(coalesce(strlen(body), 0)) AS b,
                   count(*) FILTER (WHERE status IS NULL) AS f FROM l GROUP BY run_id),
     rc AS (SELECT run_id, count(*) AS n, sum(coalesce(strlen(body), 0)) AS b,
                   count(*) FILTER (WHERE status IS NULL) AS f FROM r GROUP BY run_id)
SELECT a.run_id,
       coalesce(lc.n, 0) AS listing_requests,
       coalesce(rc.n, 0) AS revision_requests,
       (coalesce(lc.b, 0) + coalesce(rc.b, 0))::BIGINT AS body_bytes,
       coalesce(lc.f, 0) + coalesce(rc.f, 0) AS transport_failures
FROM archive_runs a LEFT JOIN lc USING (run_id) LEFT JOIN rc USING (run_id)
