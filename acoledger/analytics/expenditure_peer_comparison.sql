-- uses: expenditures_quarterly
WITH lines AS (
    SELECT aco_id, performance_year, period, metric,
           if(metric LIKE 'total%', enrollment_type, upper(trim(row_label, ' '))) AS line_item,
           max(value_numeric::VARCHAR::DOUBLE) FILTER (column_variant = 'aco_specific') AS aco_value,
           max(value_numeric::DOUBLE) FILTER (column_variant = 'all_mssp_acos') AS all_acos_value,
           first(value_numeric::DOUBLE ORDER BY column_label NOT ILIKE '%12-month%', column_label,
                 value_numeric DESC NULLS LAST)
               FILTER (column_variant = 'national_assignable_ffs') AS national_value
    FROM expenditures_quarterly
    WHERE is_latest_submission AND performance_year IS NOT NULL AND period IS NOT NULL
      AND metric IN ('total_expenditures_per_capita', 'component_expenditures_per_beneficiary',
                     'additional_utilization_rates')
      AND column_variant <> 'unmapped' AND enrollment_type IS DISTINCT FROM 'unmapped'
    GROUP BY ALL
)
SELECT *, aco_value / nullif(all_acos_value, 0) AS ratio_to_all_acos,
       aco_value / nullif(national_value, 0) AS ratio_to_national,
       count(aco_value) OVER peers AS peer_count,
       if(aco_value IS NULL, NULL, rank() OVER (peers ORDER BY aco_value NULLS LAST)) AS peer_rank
FROM lines
WINDOW peers AS (PARTITION BY performance_year, period, metric, line_item)
