-- Type, nulls and distinct values of each column of the feature table.
WITH wide AS (
    SELECT {
        'data_type': lower(replace(typeof(any_value(COLUMNS(* EXCLUDE (id_aluno)))),
            'VARCHAR', 'string')),
        'null_rows': count(*) - count(COLUMNS(* EXCLUDE (id_aluno))),
        'all_rows': count(*),
        'distinct_values': count(DISTINCT COLUMNS(* EXCLUDE (id_aluno)))
    }
    FROM $build_feature_table
)
SELECT
    column_name,
    figures.data_type,
    figures.null_rows,
    100 * figures.null_rows / nullif(figures.all_rows, 0) AS null_pct,
    figures.distinct_values
FROM wide UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
