-- uses: benchmark_aco_quarter, member_month_benchmark
SELECT q.aco_id, q.performance_year, period, quarter_num, is_current_projection, risk_score_cap,
       q.risk_adjusted_benchmark_pmpm, aco_expenditure_per_capita_pmpm, projected_savings_percentage,
       savings_status, settlement_savings_percentage,
       count(person_id) AS member_month_count, count(DISTINCT person_id) AS person_count,
       sum(m.medical_paid) AS medical_paid, avg(m.medical_paid::DOUBLE) AS claims_pmpm,
       avg(m.medical_paid::DOUBLE) / nullif(max(aco_expenditure_per_capita_pmpm), 0)
           AS claims_to_reported_ratio,
       sum(rate) AS member_benchmark_total,
       sum(rate - m.medical_paid::DOUBLE) / nullif(sum(rate), 0) AS claims_savings_percentage
FROM benchmark_aco_quarter q
LEFT JOIN (
    SELECT aco_id, performance_year, person_id, year_month[5:] AS month, medical_paid,
           if(medical_paid IS NULL, NULL, risk_adjusted_benchmark_pmpm_capped) AS rate
    FROM member_month_benchmark
    WHERE is_assigned AND regexp_full_match(year_month, '[0-9]{4}(0[1-9]|1[0-2])')
      AND year_month[:4] = printf('%04d', performance_year)
) m ON m.aco_id = q.aco_id AND m.performance_year = q.performance_year
   AND month <= printf('%02d', 3 * quarter_num)
GROUP BY ALL
