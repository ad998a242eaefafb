WITH tagged AS (
    SELECT *, coalesce(team, 'UNTAGGED') AS team_tag, coalesce(environment, 'UNTAGGED') AS env_tag
    FROM ${decimal_billing}
    WHERE company IS NOT NULL
),
lines AS (
    SELECT company, billing_month,
           coalesce(team_tag, 'ALL') AS team, coalesce(env_tag, 'ALL') AS environment,
           coalesce(sum(cost), 0)::DOUBLE AS total_cost,
           coalesce(sum(waste), 0)::DOUBLE AS waste_cost,
           count(DISTINCT resource_id) AS resources
    FROM tagged
    GROUP BY company, billing_month, ROLLUP (team_tag, env_tag)
)
SELECT *, 100 * total_cost / nullif(max(total_cost) OVER (PARTITION BY company, billing_month), 0)
    AS share_pct
FROM lines
