-- The scrubbed 14-column news snapshot from the chosen article-search replies of 2024-03-01.
WITH d AS (
    SELECT DISTINCT * FROM responses WHERE kind = 'article_search' AND run_date = DATE '2024-03-01'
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
    SELECT request_key,
           json_extract_string(el, '$.title') AS title, json_extract_string(el, '$.lang') AS lang,
           json_extract_string(el, '$.url') AS url,
           CAST(try_strptime(json_extract_string(el, '$.date'), '%Y-%m-%d') AS DATE) AS date,
           json_extract_string(el, '$.time') AS time,
           TRY_CAST(json_extract_string(el, '$.dateTime') AS TIMESTAMPTZ) AS published_at,
           json_extract_string(el, '$.image') AS image,
           TRY_CAST(json_extract_string(el, '$.sentiment') AS DOUBLE) AS sentiment,
           CASE WHEN json_type(el, '$.shares') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(el, '$.shares') AS VARCHAR)
                ELSE json_extract_string(el, '$.shares') END AS shares,
           TRY_CAST(json_extract_string(el, '$.wgt') AS BIGINT) AS wgt,
           json_extract_string(el, '$.source.title') AS source_title,
           TRY_CAST(json_extract_string(el, '$.source.ranking.importanceRank') AS BIGINT) AS source_rank,
           json_extract_string(el, '$.source.location.country.label.eng') AS source_country
    FROM e WHERE json_type(el) = 'OBJECT'
)
SELECT replace(replace(replace(request_key, chr(10), ' '), ',', ''), ';', '') AS Company_Name, replace(replace(replace(title, chr(10), ' '), ',', ''), ';', '') AS Title, replace(replace(replace(lang, chr(10), ' '), ',', ''), ';', '') AS Language,
       replace(replace(replace(url, chr(10), ' '), ',', ''), ';', '') AS URL, date AS Date, replace(replace(replace(time, chr(10), ' '), ',', ''), ';', '') AS Time, published_at AS publishedAt,
       replace(replace(replace(image, chr(10), ' '), ',', ''), ';', '') AS Image, sentiment AS Sentiment, replace(replace(replace(shares, chr(10), ' '), ',', ''), ';', '') AS Shares,
       wgt AS Article_Weight, replace(replace(replace(source_title, chr(10), ' '), ',', ''), ';', '') AS Source, source_rank AS Source_Rank,
       replace(replace(replace(source_country, chr(10), ' '), ',', ''), ';', '') AS Source_Location
FROM f
