-- Shape status, element count, chosen flag and lateness of every distinct landed reply.
WITH d AS (
    SELECT DISTINCT * FROM responses
), r AS (
    SELECT *,
           CASE kind WHEN 'symbol_search' THEN '$.bestMatches'
                     WHEN 'daily_series' THEN '$."Time Series (Daily)"'
                     ELSE '$.articles.results' END AS root,
           CASE kind WHEN 'daily_series' THEN 'OBJECT' ELSE 'ARRAY' END AS want
    FROM d
), s AS (
    SELECT *,
        CASE
            WHEN payload IS NULL THEN 'no_response'
            WHEN NOT coalesce(json_valid(payload), false) THEN 'malformed'
            WHEN json_type(payload) <> 'OBJECT' THEN 'malformed'
            WHEN kind = 'article_search' AND json_type(payload, '$.articles') IS NULL THEN 'missing_root'
            WHEN kind = 'article_search' AND json_type(payload, '$.articles') <> 'OBJECT' THEN 'malformed'
            WHEN json_type(payload, root) IS NULL THEN 'missing_root'
            WHEN json_type(payload, root) <> want THEN 'malformed'
            WHEN want = 'ARRAY' AND json_array_length(payload, root) = 0 THEN 'empty'
            WHEN want = 'OBJECT' AND len(json_keys(payload, root)) = 0 THEN 'empty'
            ELSE 'ok'
        END AS status
    FROM r
)
SELECT response_id, kind, request_key, run_date, status,
       CAST(CASE WHEN status <> 'ok' THEN 0
                 WHEN want = 'ARRAY' THEN json_array_length(payload, root)
                 ELSE len(json_keys(payload, root)) END AS BIGINT) AS n_elements,
       row_number() OVER (PARTITION BY kind, run_date, request_key
                          ORDER BY received_at DESC, response_id DESC) = 1 AS chosen,
       received_at > requested_at + INTERVAL 1 HOUR AS late
FROM s
