-- Landed copies of a revision response are identical rows.
SELECT DISTINCT response_id, run_id, ns_ord, batch_no, pos, namespace, listed_page_id, listed_title,
       status, body, error, fetched_at
FROM revision_responses
