-- Sign-ups per Monday-to-Sunday week, labelled by its Friday.
SELECT CAST(date_trunc('week', registration_date) AS DATE) + 4 AS week_label, COUNT(*) AS signups
FROM runners
GROUP BY 1
ORDER BY 1
