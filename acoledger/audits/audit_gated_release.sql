-- uses: audit_staged_sheet_markers, audit_typed_sheet_markers, audit_delivery_ranking
-- uses: audit_benchmark_year_labels, audit_agreements, audit_delivery_pairing
-- uses: audit_projection_consistency, audit_settlement_identities
-- uses: projected_savings_current, member_month_benchmark
WITH years AS (
    SELECT aco_id, performance_year, count(period) AS quarters, count(member_month_id) AS months,
           sum(risk_adjusted_benchmark_pmpm_capped) AS benchmark_total
    FROM (
        SELECT aco_id, performance_year, period FROM projected_savings_current
        UNION ALL BY NAME
        SELECT aco_id, performance_year, member_month_id, risk_adjusted_benchmark_pmpm_capped
        FROM member_month_benchmark
    )
    GROUP BY ALL
), found AS (
    SELECT aco_id, performance_year, severity, 'audit_staged_sheet_markers' AS audit
    FROM audit_staged_sheet_markers JOIN years USING (aco_id)
    UNION ALL SELECT aco_id, performance_year, severity, 'audit_typed_sheet_markers'
    FROM audit_typed_sheet_markers JOIN years USING (aco_id)
    UNION ALL SELECT aco_id, performance_year, severity, 'audit_delivery_ranking'
    FROM audit_delivery_ranking
    UNION ALL SELECT aco_id, performance_year, severity, 'audit_benchmark_year_labels'
    FROM audit_benchmark_year_labels
    UNION ALL SELECT aco_id, performance_year, severity, 'audit_agreements' FROM audit_agreements
    UNION ALL SELECT aco_id, performance_year, severity, 'audit_delivery_pairing'
    FROM audit_delivery_pairing
    UNION ALL SELECT aco_id, performance_year, severity, 'audit_projection_consistency'
    FROM audit_projection_consistency
    UNION ALL SELECT aco_id, performance_year, severity, 'audit_settlement_identities'
    FROM audit_settlement_identities
), judged AS (
    SELECT years.*, count(*) FILTER (severity = 'error') AS error_rows,
           count(*) FILTER (severity = 'warn') AS warn_rows,
           string_agg(DISTINCT audit, ',' ORDER BY audit) FILTER (severity = 'error') AS failed_audits
    FROM years LEFT JOIN found USING (aco_id, performance_year)
    GROUP BY ALL
)
SELECT aco_id, performance_year, error_rows, warn_rows, failed_audits,
       if(error_rows = 0, quarters, 0) AS released_quarters,
       if(error_rows > 0, quarters, 0) AS quarantined_quarters,
       if(error_rows = 0, months, 0) AS released_member_months,
       if(error_rows > 0, months, 0) AS quarantined_member_months,
       if(error_rows = 0, benchmark_total, NULL) AS released_benchmark_total
FROM judged
