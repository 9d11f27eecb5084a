-- Pairs of runs whose active periods share an instant.
WITH landed AS (SELECT run_id, max(t) AS last FROM (
        SELECT run_id, received_at AS t FROM listing_responses
        UNION ALL SELECT run_id, fetched_at FROM revision_responses) GROUP BY run_id),
     p AS (SELECT r.run_id, r.started_at AS s,
                  greatest(coalesce(r.finished_at, l.last, r.started_at), r.started_at) AS e
           FROM archive_runs r LEFT JOIN landed l USING (run_id))
SELECT a.run_id AS first_run_id, b.run_id AS second_run_id
FROM p a JOIN p b ON (a.s < b.s OR (a.s = b.s AND a.run_id < b.run_id)) AND b.s <= a.e
