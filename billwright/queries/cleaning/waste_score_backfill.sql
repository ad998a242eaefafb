WITH scored AS (
    SELECT *,
           1 - cpu_utilisation / 100 AS i,
           1 - memory_utilisation / 100 AS j,
           if(cpu_utilisation < 5 AND usage_hours >= 20, 1, 0) AS z,
           0.4e0 * i + 0.35e0 * (i * j) + 0.25e0 * z AS score,
           round_even(if(score > 1, 1, score) * 1e4, 0) / 1e4 AS computed_score
    FROM ${clean_billing}
)
SELECT date, resource_id, company, computed_score,
       coalesce(waste_score, computed_score) AS waste_score,
       scored.waste_score IS NULL AND computed_score IS NOT NULL AS is_backfilled
FROM scored
