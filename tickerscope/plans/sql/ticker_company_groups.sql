-- Companies linked through shared valid tickers: connected components, smallest Company_ID as group.
WITH RECURSIVE e AS (
    SELECT DISTINCT Company_ID AS c, Stock_Symbol AS t FROM symbols
    WHERE Stock_Symbol IS NOT NULL AND Stock_Symbol NOT IN ('', 'N/A')
), cc AS (
    SELECT DISTINCT x.c AS c1, y.c AS c2 FROM e x JOIN e y ON x.t = y.t
), reach(a, b) AS (
    SELECT DISTINCT c, c FROM e
    UNION
    SELECT reach.a, cc.c2 FROM reach JOIN cc ON reach.b = cc.c1
), grp AS (
    SELECT a AS Company_ID, min(b) AS group_id FROM reach GROUP BY a
), sizes AS (
    SELECT g.group_id, count(DISTINCT e.c) AS n_companies, count(DISTINCT e.t) AS n_tickers
    FROM grp g JOIN e ON e.c = g.Company_ID GROUP BY g.group_id
)
SELECT g.Company_ID, g.group_id, s.n_companies, s.n_tickers FROM grp g JOIN sizes s USING (group_id)
