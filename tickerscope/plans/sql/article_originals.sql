-- The original of each article marked as a copy: same title and body, collected first.
WITH a AS (
    SELECT DISTINCT article_id, source_uri, title, body, collected_at, is_duplicate FROM articles
), pairs AS (
    SELECT c.article_id, c.source_uri, o.article_id AS original_id, o.source_uri AS original_source_uri,
           row_number() OVER (PARTITION BY c.article_id ORDER BY o.collected_at, o.article_id) AS n
    FROM a c LEFT JOIN a o ON NOT o.is_duplicate AND c.title IS NOT DISTINCT FROM o.title
                          AND c.body IS NOT DISTINCT FROM o.body
    WHERE c.is_duplicate
)
SELECT article_id, original_id, source_uri, original_source_uri FROM pairs WHERE n = 1
