-- News history after upserting the runs 2024-02-29 and 2024-03-01 on (Company_Name, uri).
WITH d AS (
    SELECT DISTINCT * FROM responses WHERE kind = 'article_search'
      AND run_date IN (DATE '2024-02-29', DATE '2024-03-01')
      AND request_key IN (SELECT Company_Name FROM watchlist)
), c AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, request_key
                                 ORDER BY received_at DESC, response_id DESC) AS rn
    FROM d
), ok AS (
    SELECT run_date, request_key, json_extract(payload, '$.articles.results') AS arr
    FROM c
    WHERE rn = 1 AND payload IS NOT NULL AND coalesce(json_valid(payload), false)
      AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.articles') = 'OBJECT'
      AND json_type(payload, '$.articles.results') = 'ARRAY'
), e AS (
    SELECT run_date, request_key, i, json_extract(arr, '$[' || (i - 1) || ']') AS el
    FROM (SELECT run_date, request_key, arr,
                 unnest(range(1, CAST(json_array_length(arr) AS BIGINT) + 1)) AS i FROM ok)
)
, f AS (
    SELECT run_date, request_key AS Company_Name, i, json_extract_string(el, '$.uri') AS uri,
           json_extract_string(el, '$.title') AS title,
           CAST(try_strptime(json_extract_string(el, '$.date'), '%Y-%m-%d') AS DATE) AS date,
           json_extract_string(el, '$.source.title') AS source_title
    FROM e WHERE json_type(el) = 'OBJECT'
), per_run AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, Company_Name, uri ORDER BY i DESC) AS last_in_reply
    FROM f WHERE uri IS NOT NULL
), runs AS (
    SELECT * FROM per_run WHERE last_in_reply = 1
)
SELECT Company_Name, uri, arg_max_null(title, run_date) AS title, arg_max_null(date, run_date) AS date,
       arg_max_null(source_title, run_date) AS source_title, min(run_date) AS first_run, max(run_date) AS last_run
FROM runs GROUP BY Company_Name, uri
