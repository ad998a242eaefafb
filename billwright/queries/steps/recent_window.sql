SELECT * FROM ${clean_billing}
QUALIFY date >= max(date) OVER () - 30
