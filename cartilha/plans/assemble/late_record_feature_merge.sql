-- However the records are delivered, the merged table is that of a full build.
FROM $build_feature_table
