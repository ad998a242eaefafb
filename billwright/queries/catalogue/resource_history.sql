WITH days AS (
    SELECT resource_id, date, min(instance_type) AS instance_type, min(environment) AS environment,
           min(team) AS team, min(is_reserved) AS is_reserved, min(waste_label) AS waste_label
    FROM ${clean_billing}
    WHERE resource_id IS NOT NULL
    GROUP BY resource_id, date
),
states AS (
    SELECT resource_id, date, {
        instance_type: last_value(instance_type IGNORE NULLS) OVER so_far,
        environment: last_value(environment IGNORE NULLS) OVER so_far,
        team: last_value(team IGNORE NULLS) OVER so_far,
        is_reserved: last_value(is_reserved IGNORE NULLS) OVER so_far,
        waste_label: last_value(waste_label IGNORE NULLS) OVER so_far
    } AS state
    FROM days
    WINDOW so_far AS (PARTITION BY resource_id ORDER BY date)
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY resource_id ORDER BY date)
)
SELECT resource_id, (row_number() OVER timeline)::INT AS version_no, date AS valid_from,
       lead(date) OVER timeline - 1 AS valid_to, state.*
FROM changes
WINDOW timeline AS (PARTITION BY resource_id ORDER BY date)
