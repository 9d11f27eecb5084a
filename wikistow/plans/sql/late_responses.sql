-- Responses landed after a response, in the same table, of a run ordered after their own run.
WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS seq FROM archive_runs),
     landed AS (SELECT DISTINCT 'revision' AS source, response_id, run_id FROM revision_responses
                UNION ALL
                SELECT DISTINCT 'listing', response_id, run_id FROM listing_responses),
     s AS (SELECT l.source, l.response_id, l.run_id, r.seq,
                  max(r.seq) OVER (PARTITION BY l.source ORDER BY l.response_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
           FROM landed l JOIN runs r USING (run_id))
SELECT s.source, s.response_id, s.run_id, r2.run_id AS landed_after_run_id
FROM s JOIN runs r2 ON r2.seq = s.before
WHERE s.before > s.seq
