-- Every candidate of the chosen symbol-search replies of 2024-02-27, with its parsed score.
WITH d AS (
    SELECT DISTINCT * FROM responses WHERE kind = 'symbol_search' AND run_date = DATE '2024-02-27'
), c AS (
    SELECT *, row_number() OVER (PARTITION BY request_key
                                 ORDER BY received_at DESC, response_id DESC) AS rn
    FROM d
), ch AS (
    SELECT request_key, json_extract(payload, '$.bestMatches') AS arr
    FROM c
    WHERE rn = 1 AND payload IS NOT NULL AND coalesce(json_valid(payload), false)
      AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.bestMatches') = 'ARRAY'
), e AS (
    SELECT request_key, i, json_extract(arr, '$[' || (i - 1) || ']') AS el
    FROM (SELECT request_key, arr, unnest(range(1, CAST(json_array_length(arr) AS BIGINT) + 1)) AS i FROM ch)
), v AS (
    SELECT request_key, i,
           json_extract_string(el, '$."1. symbol"') AS sym, json_extract_string(el, '$."2. name"') AS nm,
           json_extract_string(el, '$."3. type"') AS typ, json_extract_string(el, '$."4. region"') AS reg,
           json_extract_string(el, '$."8. currency"') AS cur, json_extract_string(el, '$."9. matchScore"') AS sc
    FROM e
)
SELECT request_key, CAST(i AS INTEGER) AS position, sym AS Stock_Symbol, nm AS Stock_Name,
       typ AS Stock_Type, reg AS Stock_Region, cur AS Stock_Currency, sc AS score_text,
       CASE WHEN regexp_full_match(sc, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sc AS DOUBLE) END AS match_score
FROM v
