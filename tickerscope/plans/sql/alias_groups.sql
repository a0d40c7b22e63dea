-- Watched companies linked through shared normalized aliases: components, smallest name as group.
WITH RECURSIVE raw AS (
    SELECT Company_Name, unnest([Company_Name, Alternative_Company_Name_1, Alternative_Company_Name_2]) AS v
    FROM watchlist
), e AS (
    SELECT DISTINCT Company_Name AS c, trim(regexp_replace(lower(v), '[^\p{L}\p{N}]+', ' ', 'g')) AS t
    FROM raw WHERE v IS NOT NULL AND v <> 'N/A'
      AND trim(regexp_replace(lower(v), '[^\p{L}\p{N}]+', ' ', 'g')) <> ''
), cc AS (
    SELECT DISTINCT x.c AS c1, y.c AS c2 FROM e x JOIN e y ON x.t = y.t
), reach(a, b) AS (
    SELECT DISTINCT c, c FROM e
    UNION
    SELECT reach.a, cc.c2 FROM reach JOIN cc ON reach.b = cc.c1
), grp AS (
    SELECT a AS Company_Name, min(b) AS group_id FROM reach GROUP BY a
)
SELECT Company_Name, group_id, count(*) OVER (PARTITION BY group_id) AS n_companies FROM grp
