-- Quotes of the tickers that the replies of 2024-02-27 give for the company list.
WITH resolved AS (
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
    ), cand AS (
        SELECT request_key, nm, sym, reg, cur,
               CASE WHEN regexp_full_match(sc, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sc AS DOUBLE) END AS score
        FROM v
    ), comp AS (
        SELECT DISTINCT Company_Name, Company_ID FROM companies
        WHERE Company_Name IS NOT NULL AND Company_Name NOT IN ('', 'N/A')
    )
    SELECT comp.Company_Name, comp.Company_ID, cand.nm AS Stock_Name, cand.sym AS Stock_Symbol,
           cand.reg AS Stock_Region, cand.cur AS Stock_Currency
    FROM comp JOIN cand ON comp.Company_ID = cand.request_key
    WHERE cand.score > 0.299
), s AS (
    SELECT DISTINCT nullif(Company_Name, 'nan') AS Company_Name, nullif(Company_ID, 'nan') AS Company_ID,
           nullif(Stock_Symbol, 'nan') AS Stock_Symbol, nullif(Stock_Region, 'nan') AS Stock_Region,
           nullif(Stock_Currency, 'nan') AS Stock_Currency
    FROM resolved
), v AS (
    SELECT *, row_number() OVER (PARTITION BY Stock_Symbol, Date ORDER BY updated_at DESC) AS vr FROM bars
), k AS (
    SELECT *, row_number() OVER (PARTITION BY Stock_Symbol ORDER BY Date DESC) AS bar_rank FROM v WHERE vr = 1
)
SELECT s.Company_Name, s.Company_ID, s.Stock_Symbol, k.Date, abs(k.adjusted_close) AS Stock_price,
       k.volume AS Volume, s.Stock_Region, s.Stock_Currency
FROM s JOIN k ON s.Stock_Symbol = k.Stock_Symbol
WHERE s.Stock_Symbol NOT IN ('', 'N/A') AND k.bar_rank <= 100 AND k.adjusted_close IS NOT NULL
  AND k.volume IS NOT NULL
