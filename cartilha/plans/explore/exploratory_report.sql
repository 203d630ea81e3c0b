-- One figure from each row of the single studies.
SELECT 'feature_column_profile' AS section, column_name AS item, null_pct AS value
FROM $feature_column_profile
UNION ALL
SELECT 'class_and_network_counts', column_name || ':' || member, share
FROM $class_and_network_counts
UNION ALL
SELECT 'weighted_literacy_rates', dimension || ':' || member, weighted_rate
FROM $weighted_literacy_rates
UNION ALL
SELECT 'state_coverage_by_year', ano::VARCHAR, states FROM $state_coverage_by_year
UNION ALL
SELECT 'context_rank_correlations', feature, spearman FROM $context_rank_correlations
UNION ALL
SELECT 'rate_by_development_quintile', quintile::VARCHAR, mean_rate
FROM $rate_by_development_quintile
UNION ALL
SELECT 'rate_by_urbanization_band', band, mean_rate FROM $rate_by_urbanization_band
UNION ALL
SELECT 'target_gap_histogram', bin::VARCHAR, row_count FROM $target_gap_histogram
UNION ALL
SELECT 'target_attainment_share', 'all', attained_share FROM $target_attainment_share
