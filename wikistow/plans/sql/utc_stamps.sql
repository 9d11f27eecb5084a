-- Retrieval stamp and snapshot tag of each distinct revision response, in UTC.
SELECT DISTINCT response_id,
       strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS retrieved_at,
       strftime(fetched_at AT TIME ZONE 'UTC', '%Y.%m.%d') AS tag
FROM revision_responses
