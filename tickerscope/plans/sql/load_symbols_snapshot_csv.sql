-- The symbols snapshot read back: every listing match above 0.299, text kept exactly.
WITH c AS (
    SELECT DISTINCT Company_Name, Company_ID,
           trim(regexp_replace(lower(Company_Name), '[^\p{L}\p{N}]+', ' ', 'g')) AS n
    FROM companies WHERE Company_Name IS NOT NULL AND Company_Name NOT IN ('', 'N/A')
), l AS (
    SELECT *, trim(regexp_replace(lower(Stock_Name), '[^\p{L}\p{N}]+', ' ', 'g')) AS n
    FROM listings WHERE Stock_Name IS NOT NULL
), cg AS (
    SELECT *, list_distinct(list_transform(range(1, length(' ' || n || ' ') - 1),
                                           lambda i: substring(' ' || n || ' ', i, 3))) AS g
    FROM c WHERE n <> ''
), lg AS (
    SELECT *, list_distinct(list_transform(range(1, length(' ' || n || ' ') - 1),
                                           lambda i: substring(' ' || n || ' ', i, 3))) AS g
    FROM l WHERE n <> ''
), scored AS (
    SELECT cg.Company_Name, cg.Company_ID, lg.Stock_Name, lg.Stock_Symbol, lg.Stock_Region,
           lg.Stock_Currency,
           len(list_intersect(cg.g, lg.g)) / (len(cg.g) + len(lg.g) - len(list_intersect(cg.g, lg.g))) AS s
    FROM cg, lg
)
SELECT Company_Name, Company_ID, Stock_Name, Stock_Symbol, Stock_Region, Stock_Currency
FROM scored WHERE s > 0.299
