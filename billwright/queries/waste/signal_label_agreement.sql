WITH rules (signal, waste_label, firing) AS (
    VALUES ('zombie_signal', 'zombie_instance', 1), ('overprov_signal', 'overprovisioned', 1),
           ('reservation_gap', 'reservation_waste', 1), ('zero_req_7d_sum', 'idle_storage', 7)
),
readings AS (
    SELECT signal, reading, waste_label AS label
    FROM ${build_features}
    UNPIVOT (reading FOR signal IN (
        zombie_signal, overprov_signal, reservation_gap, zero_req_7d_sum
    ))
)
SELECT signal, waste_label,
       count(*) FILTER (reading = firing AND label = waste_label) AS true_positives,
       count(*) FILTER (reading = firing AND label <> waste_label) AS false_positives,
       count(*) FILTER (reading <> firing AND label = waste_label) AS false_negatives,
       count(*) FILTER (reading <> firing AND label <> waste_label) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS signal_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS signal_recall
FROM rules LEFT JOIN readings USING (signal)
GROUP BY signal, waste_label
