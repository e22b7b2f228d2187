-- uses: id_to_person, member_month_benchmark
WITH counting AS (
    SELECT *, regexp_extract(file_name, '^[^.]*\.([^.]*)\.', 1) AS aco_id,
           period[:4]::INT AS performance_year
    FROM quality_rosters JOIN id_to_person USING (bene_mbi_id)
    WHERE regexp_full_match(period, '[0-9]{4}Q[1-4]') AND file_name LIKE '%.%.%'
    QUALIFY period = max(period) OVER (PARTITION BY aco_id, person_id, performance_year)
), attributed AS (
    SELECT aco_id, person_id, performance_year,
           max(top_clinic_id) FILTER (top_clinic_id <> '') AS clinic_id,
           bool_or(dm_filter = '1') AS dm, bool_or(bcs_filter = '1') AS bcs,
           bool_or(dep_filter = '1') AS dep, bool_or(htn_filter = '1') AS htn
    FROM counting GROUP BY ALL
), clinics AS (
    SELECT aco_id, performance_year, clinic_id, count(*) AS member_month_count,
           count(DISTINCT person_id) AS person_count,
           count(DISTINCT person_id) FILTER (dm) AS dm_persons,
           count(DISTINCT person_id) FILTER (bcs) AS bcs_persons,
           count(DISTINCT person_id) FILTER (dep) AS dep_persons,
           count(DISTINCT person_id) FILTER (htn) AS htn_persons,
           sum(m.medical_paid) FILTER (risk_adjusted_benchmark_pmpm_capped IS NOT NULL) AS medical_paid,
           sum(risk_adjusted_benchmark_pmpm_capped) FILTER (m.medical_paid IS NOT NULL) AS benchmark_total
    FROM member_month_benchmark m LEFT JOIN attributed USING (aco_id, person_id, performance_year)
    WHERE is_assigned AND has_benchmark
    GROUP BY ALL
), rated AS (
    SELECT *, medical_paid::DOUBLE / nullif(benchmark_total, 0) AS spend_ratio FROM clinics
)
SELECT *, CASE WHEN clinic_id IS NOT NULL AND spend_ratio IS NOT NULL THEN 1 + (
    SELECT count(clinic_id) FROM rated other
    WHERE other.aco_id = own.aco_id AND other.performance_year = own.performance_year
      AND other.spend_ratio < own.spend_ratio) END AS spend_rank
FROM rated own
