-- Every object element of every chosen article-search reply, unscrubbed, with source fields.
WITH d AS (
    SELECT DISTINCT * FROM responses WHERE kind = 'article_search'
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
SELECT run_date, request_key, CAST(i AS INTEGER) AS position,
       json_extract_string(el, '$.uri') AS uri,
       json_extract_string(el, '$.title') AS title,
       json_extract_string(el, '$.body') AS body,
       json_extract_string(el, '$.lang') AS lang,
       json_extract_string(el, '$.url') AS url,
       json_extract_string(el, '$.image') AS image,
       CAST(try_strptime(json_extract_string(el, '$.date'), '%Y-%m-%d') AS DATE) AS date,
       TRY_CAST(json_extract_string(el, '$.dateTime') AS TIMESTAMPTZ) AS published_at,
       TRY_CAST(json_extract_string(el, '$.sentiment') AS DOUBLE) AS sentiment,
       TRY_CAST(json_extract_string(el, '$.wgt') AS BIGINT) AS wgt,
       json_extract_string(el, '$.source.title') AS source_title,
       TRY_CAST(json_extract_string(el, '$.source.ranking.importanceRank') AS BIGINT) AS source_rank,
       json_extract_string(el, '$.source.location.country.label.eng') AS source_country
FROM e
WHERE json_type(el) = 'OBJECT'
