-- uses: preferred_fields
SELECT aco_id, performance_year, enrollment_type, submission_id, is_embargoed, file_path,
       max(number) FILTER (field = 'cms_hcc_national_mean_by1') AS cms_hcc_national_mean_by1,
       max(number) FILTER (field = 'cms_hcc_national_mean_by2') AS cms_hcc_national_mean_by2,
       max(number) FILTER (field = 'cms_hcc_national_mean_by3') AS cms_hcc_national_mean_by3,
       max(number) FILTER (field = 'cms_hcc_national_mean_py') AS cms_hcc_national_mean_py,
       max(number) FILTER (field = 'demographic_national_mean_by1') AS demographic_national_mean_by1,
       max(number) FILTER (field = 'demographic_national_mean_by2') AS demographic_national_mean_by2,
       max(number) FILTER (field = 'demographic_national_mean_by3') AS demographic_national_mean_by3,
       max(number) FILTER (field = 'demographic_national_mean_py') AS demographic_national_mean_py
FROM preferred_fields WHERE table_code = 'A2'
GROUP BY ALL
