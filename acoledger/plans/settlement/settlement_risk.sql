-- uses: preferred_fields
SELECT aco_id, performance_year, enrollment_type, submission_id, is_embargoed, file_path,
       max(number) FILTER (field = 'risk_score_weight') AS risk_score_weight,
       max(number) FILTER (field = 'by3_cms_hcc_risk_score') AS by3_cms_hcc_risk_score,
       max(number) FILTER (field = 'py_cms_hcc_risk_score') AS py_cms_hcc_risk_score,
       max(number) FILTER (field = 'uncapped_risk_ratio') AS uncapped_risk_ratio,
       max(number) FILTER (field = 'by3_demographic_risk_score') AS by3_demographic_risk_score,
       max(number) FILTER (field = 'py_demographic_risk_score') AS py_demographic_risk_score,
       max(number) FILTER (field = 'demographic_risk_ratio') AS demographic_risk_ratio,
       max(number) FILTER (field = 'aggregate_cap') AS aggregate_cap,
       max(number) FILTER (field = 'final_risk_ratio') AS final_risk_ratio
FROM preferred_fields WHERE table_code = 'A1'
GROUP BY ALL
