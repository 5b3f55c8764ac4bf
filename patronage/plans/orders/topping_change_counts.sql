-- Whole-number entries of the typed topping lists, counted by list.
WITH entries AS (
    SELECT 1 AS excluded, TRIM(UNNEST(STRING_SPLIT(exclusions, ',')), ' ') AS entry FROM customer_orders
    UNION ALL
    SELECT 0, TRIM(UNNEST(STRING_SPLIT(extras, ',')), ' ') FROM customer_orders
)
SELECT TRY_CAST(entry AS BIGINT) AS topping_id,
       CAST(SUM(excluded) AS BIGINT) AS times_excluded, CAST(SUM(1 - excluded) AS BIGINT) AS times_added
FROM entries
WHERE REGEXP_FULL_MATCH(entry, '[0-9]+') AND TRY_CAST(entry AS BIGINT) IS NOT NULL
GROUP BY 1
