-- The size of each export.
SELECT 'feature_table' AS name, count(*) AS row_count, 40 AS column_count FROM $measured_pupils
UNION ALL SELECT 'indicator_history', count(*), 5 FROM indicator_history
UNION ALL SELECT 'target_results', count(*), 4 FROM target_results
UNION ALL SELECT 'municipalities', count(*), 3 FROM municipalities
UNION ALL SELECT 'latest_targets', count(*), 10 FROM $latest_target_snapshot
