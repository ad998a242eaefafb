-- Tries every number of reserved instances up to the pool's peak.
WITH billing AS (SELECT *, max(date) OVER () AS latest FROM ${clean_billing}),
resource_days AS (
    SELECT {company: company, cloud_provider: cloud_provider, region: region,
            instance_type: instance_type} AS pool,
           date, resource_id, max(usage_hours)::DECIMAL(24, 10) AS hours,
           bool_or(is_reserved AND date = latest) AS is_held
    FROM billing
    WHERE date > latest - 90
      AND company || cloud_provider || region || instance_type || resource_id IS NOT NULL
      AND usage_hours IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT pool, date, sum(hours) AS demand, count(*) FILTER (is_held) AS held,
           max(sum(hours)) OVER (PARTITION BY pool) AS peak
    FROM resource_days
    GROUP BY pool, date
),
options AS (
    SELECT pool, k, sum(demand) AS demand_hours, sum(held)::BIGINT AS current_reserved,
           k * (0.60 * 24 * 90)::INT + sum(greatest(demand - 24 * k, 0)) AS charge
    FROM (SELECT *, unnest(range(ceil(peak / 24)::BIGINT + 1)) AS k FROM days)
    GROUP BY pool, k
    QUALIFY row_number() OVER (PARTITION BY pool ORDER BY charge, k) = 1
),
cleaned AS (SELECT pool.*, *, false AS is_reserved, 0 AS usage_hours, 0 AS storage_gb FROM options)
SELECT company, cloud_provider, region, instance_type, demand_hours::DOUBLE AS demand_hours,
       current_reserved, k AS recommended_reserved, price * cost_multiplier AS hourly_rate,
       hourly_rate * demand_hours AS on_demand_cost, hourly_rate * charge AS planned_cost
FROM ${pricing_rules}
