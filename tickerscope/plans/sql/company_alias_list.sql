-- Distinct normalized usable aliases per watched company.
WITH raw AS (
    SELECT Company_Name, unnest([Company_Name, Alternative_Company_Name_1, Alternative_Company_Name_2]) AS v
    FROM watchlist
)
SELECT DISTINCT Company_Name, trim(regexp_replace(lower(v), '[^\p{L}\p{N}]+', ' ', 'g')) AS alias
FROM raw
WHERE v IS NOT NULL AND v <> 'N/A' AND trim(regexp_replace(lower(v), '[^\p{L}\p{N}]+', ' ', 'g')) <> ''
