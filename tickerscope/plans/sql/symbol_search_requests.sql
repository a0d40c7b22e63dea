-- One percent-encoded symbol-search keyword per distinct valid company.
SELECT DISTINCT Company_ID, Company_Name, url_encode(Company_Name) AS keyword,
       'function=SYMBOL_SEARCH&keywords=' || url_encode(Company_Name) AS query
FROM companies
WHERE Company_Name IS NOT NULL AND Company_Name NOT IN ('', 'N/A')
