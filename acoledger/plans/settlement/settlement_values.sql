-- uses: stage_settlement_cells
SELECT * EXCLUDE (period),
       submission_rank = 1 AS is_preferred_submission,
       CASE WHEN table_code <> 'A2' THEN section_code
            WHEN contains(upper(block_label), 'MEAN CMS-HCC RISK SCORES') THEN 'CMS_HCC'
            WHEN contains(upper(block_label), 'MEAN DEMOGRAPHIC RISK SCORES') THEN 'DEMOGRAPHIC'
       END AS section_key,
       CASE WHEN row_kind IN ('CODE', 'TOTAL') THEN 'total'
            WHEN (table_code, upper(trim(row_label, ' '))) = ('A1', 'WEIGHTED AVERAGE')
            THEN 'weighted_average'
            ELSE coalesce({label_cohort:row_label}, 'unmapped') END AS enrollment_type,
       coalesce(upper(trim(column_code, ' ')), map(
           ['BY1', 'BY2', 'BY3', 'PY', 'BENCHMARK', 'PERFORMANCE YEAR', 'BENCHMARK PERIOD'],
           ['BY1', 'BY2', 'BY3', 'PY', 'BENCHMARK', 'PY', 'BENCHMARK_PERIOD']
       )[upper(trim(column_label, ' '))]) AS column_key,
       trim(coalesce(value_text, ''), ' ') IN ('', '-', '–') AS is_placeholder
FROM (
    SELECT *, dense_rank() OVER (
                  PARTITION BY aco_id, performance_year
                  ORDER BY coalesce(is_embargoed::INTEGER, 0.5), file_date DESC, submission_id DESC,
                           file_path DESC)::INTEGER AS submission_rank
    FROM stage_settlement_cells
)
