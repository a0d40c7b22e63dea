-- Issues of the company list per Company_ID.
WITH per_row AS (
    SELECT Company_Name, Company_ID, count(*) AS n FROM companies GROUP BY ALL
), per_id AS (
    SELECT Company_ID, sum(n) AS n_rows,
           bool_or(Company_Name IS NULL OR Company_Name IN ('', 'N/A')) AS invalid_name,
           bool_or(coalesce(regexp_matches(Company_Name, '^[\s\v\p{Z}\x{85}]|[\s\v\p{Z}\x{85}]$|[\s\v\p{Z}\x{85}]{2}'), false)) AS padded_name,
           bool_or(n > 1) AS repeated_row
    FROM per_row GROUP BY Company_ID
), canon AS (
    SELECT DISTINCT Company_ID,
           lower(regexp_replace(regexp_replace(Company_Name, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g'), '[\s\v\p{Z}\x{85}]+', ' ', 'g')) AS c
    FROM per_row WHERE Company_Name IS NOT NULL AND Company_Name NOT IN ('', 'N/A')
), shared AS (
    SELECT DISTINCT Company_ID FROM canon WHERE c IN (SELECT c FROM canon GROUP BY c HAVING count(*) > 1)
)
SELECT Company_ID, 'invalid_name' AS issue, n_rows FROM per_id WHERE invalid_name
UNION ALL SELECT Company_ID, 'padded_name', n_rows FROM per_id WHERE padded_name
UNION ALL SELECT Company_ID, 'repeated_row', n_rows FROM per_id WHERE repeated_row
UNION ALL SELECT p.Company_ID, 'shared_name', p.n_rows FROM per_id p JOIN shared s USING (Company_ID)
