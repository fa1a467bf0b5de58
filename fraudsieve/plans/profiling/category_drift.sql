WITH counts AS (
    SELECT column_name, categories[column_no] AS category,
        count(*) FILTER (side = 'history') AS history_txns,
        count(*) FILTER (side = 'feed') AS feed_txns
    FROM (FROM txns UNION ALL FROM deliveries), category_columns
    WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT *,
    history_txns / nullif(sum(history_txns) OVER (PARTITION BY column_name), 0) AS history_share,
    feed_txns / nullif(sum(feed_txns) OVER (PARTITION BY column_name), 0) AS feed_share,
    CASE 0 WHEN history_txns THEN 'unseen' WHEN feed_txns THEN 'gone' ELSE 'known' END AS status
FROM counts
