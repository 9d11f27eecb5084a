-- Peak number of a run's revision requests in any window [t, t + 60 s) starting at a fetch.
WITH f AS (SELECT DISTINCT response_id, run_id, fetched_at FROM revision_responses),
     w AS (SELECT a.run_id, a.response_id, count(*) AS n
           FROM f a JOIN f b ON a.run_id = b.run_id
            AND b.fetched_at >= a.fetched_at AND b.fetched_at < a.fetched_at + INTERVAL 60 SECOND
           GROUP BY a.run_id, a.response_id)
SELECT run_id, count(*) AS requests,
       (SELECT max(n) FROM w WHERE w.run_id = f.run_id) AS peak_per_minute,
       (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS span_seconds
FROM f GROUP BY run_id
