-- Per watched company: status of its article-search reply of 2024-03-01 and element counts.
WITH d AS (
    SELECT DISTINCT * FROM responses WHERE kind = 'article_search' AND run_date = DATE '2024-03-01'
), c AS (
    SELECT *, row_number() OVER (PARTITION BY request_key
                                 ORDER BY received_at DESC, response_id DESC) AS rn
    FROM d
), st AS (
    SELECT request_key, payload,
        CASE
            WHEN payload IS NULL THEN 'no_response'
            WHEN NOT coalesce(json_valid(payload), false) THEN 'malformed'
            WHEN json_type(payload) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(payload, '$.articles') IS NULL THEN 'missing_root'
            WHEN json_type(payload, '$.articles') <> 'OBJECT' THEN 'malformed'
            WHEN json_type(payload, '$.articles.results') IS NULL THEN 'missing_root'
            WHEN json_type(payload, '$.articles.results') <> 'ARRAY' THEN 'malformed'
            WHEN json_array_length(payload, '$.articles.results') = 0 THEN 'empty'
            ELSE 'ok'
        END AS status
    FROM c WHERE rn = 1
), e AS (
    SELECT request_key, json_type(json_extract(payload, '$.articles.results'), '$[' || (i - 1) || ']') AS t
    FROM (SELECT request_key, payload,
                 unnest(range(1, CAST(json_array_length(payload, '$.articles.results') AS BIGINT) + 1)) AS i
          FROM st WHERE status = 'ok')
), cnt AS (
    SELECT request_key, count(*) FILTER (WHERE t = 'OBJECT') AS n_rows,
           count(*) FILTER (WHERE t IS DISTINCT FROM 'OBJECT') AS n_rej
    FROM e GROUP BY request_key
), names AS (
    SELECT DISTINCT Company_Name FROM watchlist
)
SELECT names.Company_Name,
       CASE WHEN names.Company_Name IN ('', 'N/A') THEN 'skipped'
            WHEN st.status IS NULL THEN 'no_response' ELSE st.status END AS status,
       CAST(CASE WHEN names.Company_Name NOT IN ('', 'N/A') AND st.status = 'ok' THEN coalesce(cnt.n_rows, 0) ELSE 0 END AS BIGINT) AS n_rows,
       CAST(CASE WHEN names.Company_Name NOT IN ('', 'N/A') AND st.status = 'ok' THEN coalesce(cnt.n_rej, 0) ELSE 0 END AS BIGINT) AS n_rejected
FROM names LEFT JOIN st ON names.Company_Name = st.request_key
           LEFT JOIN cnt ON names.Company_Name = cnt.request_key
