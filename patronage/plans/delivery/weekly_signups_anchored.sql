-- Sign-ups per seven-day week aligned to Friday 2021-01-01.
SELECT registration_date - CAST(((registration_date - DATE '2021-01-01') % 7 + 7) % 7 AS INTEGER)
           AS week_label,
       COUNT(*) AS signups
FROM runners
GROUP BY 1
ORDER BY 1
