SELECT date, resource_id, year, month, day_of_week, is_weekend, week_num, quarter
FROM ${clean_billing}
