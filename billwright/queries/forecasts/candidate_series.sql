-- Every spend series, however short.
WITH billing AS (SELECT * FROM ${decimal_billing} WHERE company IS NOT NULL)
SELECT 'company' AS level, company, 'ALL' AS service, date, coalesce(sum(cost), 0) AS spend
FROM billing
GROUP BY company, date
UNION ALL
SELECT 'service', company, service, date, coalesce(sum(cost), 0)
FROM billing
WHERE service IS NOT NULL
GROUP BY company, service, date
