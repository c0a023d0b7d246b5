WITH distinct_turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS said,
        md5(length(speaker) || ':' || speaker || ':' || said) AS digest,
        '<|im_start|>' || speaker || chr(10) AS head, said || '<|im_end|>' || chr(10) AS body
    FROM conversations WHERE conv_id IS NOT NULL
),
turns AS (
    SELECT *, (row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, digest) - 1) // 1024 AS part
    FROM distinct_turns
),
logs AS (SELECT conv_id, string_agg(digest, '' ORDER BY turn NULLS FIRST, digest) AS log FROM turns GROUP BY 1),
maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies FROM logs a
    WHERE NOT EXISTS (FROM logs b WHERE b.log <> a.log AND starts_with(b.log, a.log)) GROUP BY log
),
placed AS (
    SELECT *, sum(length(head || body)) OVER (PARTITION BY conv_id, part ORDER BY turn NULLS FIRST, digest) AS ends
    FROM turns
)
SELECT
    conv_id, part, count(*) AS n_turns, n_copies, string_agg(head || body, '' ORDER BY ends) AS text,
    coalesce(string_agg((ends - length(body)) || ':' || ends, ',' ORDER BY ends) FILTER (speaker = 'assistant'), '')
        AS loss_spans
FROM placed JOIN maximal USING (conv_id) GROUP BY ALL
