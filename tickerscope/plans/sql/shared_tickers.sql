-- Valid tickers held by two or more companies.
SELECT Stock_Symbol, count(DISTINCT Company_ID) AS n_companies, list_sort(list_distinct(list(Company_ID))) AS company_ids
FROM symbols WHERE Stock_Symbol IS NOT NULL AND Stock_Symbol NOT IN ('', 'N/A')
GROUP BY Stock_Symbol HAVING count(DISTINCT Company_ID) >= 2
