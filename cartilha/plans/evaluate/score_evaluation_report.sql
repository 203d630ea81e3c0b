-- Every figure of the single evaluations, one per row.
SELECT 'panel' AS section, weighting AS item, metric, value
FROM $metric_panel UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (weighting))))
UNION ALL
SELECT 'confusion', 'actual_' || actual, 'predicted_' || predicted, share FROM $confusion_shares
UNION ALL
SELECT 'screening', threshold::VARCHAR, metric, value
FROM $screening_threshold_table
UNPIVOT INCLUDE NULLS (value FOR metric IN (recall_at_risk, precision_at_risk, flagged_share))
UNION ALL
SELECT 'calibration', bin::VARCHAR, metric, value
FROM $calibration_deciles UNPIVOT (value FOR metric IN (mean_prob, observed_rate))
