WITH days AS (
    SELECT company, date, spend, year(date) * 12 + month(date) AS month_no,
           sum(spend) OVER (PARTITION BY company, year(date), month(date) ORDER BY date) AS to_date
    FROM ${candidate_series}
    WHERE level = 'company'
),
months AS (SELECT company, month_no, sum(spend) AS total FROM days GROUP BY ALL),
watched AS (
    SELECT m.company, m.month_no, m.total, sum(earlier.total) AS usual
    FROM months m
    JOIN months earlier ON earlier.company = m.company
                       AND m.month_no - earlier.month_no IN (1, 2, 3)
    GROUP BY ALL
    HAVING count(*) = 3
)
SELECT company, strftime(min(date), '%Y-%m') AS billing_month,
       usual::DOUBLE / 3 AS baseline_monthly, min(date) AS breach_date,
       min(to_date)::DOUBLE AS spend_at_breach, total::DOUBLE AS month_spend
FROM days JOIN watched USING (company, month_no)
WHERE 3 * to_date > 1.2 * usual
GROUP BY company, month_no, usual, total
