-- uses: benchmark_historical, benchmark_acpt, benchmark_trend, benchmark_risk_scores
-- uses: expenditures_annual, expenditures_quarterly, expenditures_regional, member_month_risk
-- uses: settlement_values, settlement_member_month_risk, settlement_risk_ratio
-- uses: projected_benchmark_by_type, projected_benchmark_by_type_current, projected_savings
-- uses: projected_savings_current, settlement_outcome, settlement_risk
-- uses: settlement_historical_benchmark, settlement_renormalization, benchmark_aco_quarter
-- uses: member_month_benchmark
SELECT '_int_input_layer' AS layer, 'benchmark_historical' AS table_name, count(*) AS row_count
FROM benchmark_historical
UNION ALL SELECT '_int_input_layer', 'benchmark_acpt', count(*) FROM benchmark_acpt
UNION ALL SELECT '_int_input_layer', 'benchmark_trend', count(*) FROM benchmark_trend
UNION ALL SELECT '_int_input_layer', 'benchmark_risk_scores', count(*) FROM benchmark_risk_scores
UNION ALL SELECT '_int_input_layer', 'expenditures_annual', count(*) FROM expenditures_annual
UNION ALL SELECT '_int_input_layer', 'expenditures_quarterly', count(*) FROM expenditures_quarterly
UNION ALL SELECT '_int_input_layer', 'expenditures_regional', count(*) FROM expenditures_regional
UNION ALL SELECT '_int_input_layer', 'member_month_risk', count(*) FROM member_month_risk
UNION ALL SELECT '_int_input_layer', 'settlement_values', count(*) FROM settlement_values
UNION ALL SELECT '_int_input_layer', 'settlement_member_month_risk', count(*) FROM settlement_member_month_risk
UNION ALL SELECT '_int_input_layer', 'settlement_risk_ratio', count(*) FROM settlement_risk_ratio
UNION ALL SELECT 'input_layer', 'projected_benchmark_by_type', count(*) FROM projected_benchmark_by_type
UNION ALL SELECT 'input_layer', 'projected_benchmark_by_type_current', count(*) FROM projected_benchmark_by_type_current
UNION ALL SELECT 'input_layer', 'projected_savings', count(*) FROM projected_savings
UNION ALL SELECT 'input_layer', 'projected_savings_current', count(*) FROM projected_savings_current
UNION ALL SELECT 'input_layer', 'settlement_outcome', count(*) FROM settlement_outcome
UNION ALL SELECT 'input_layer', 'settlement_risk', count(*) FROM settlement_risk
UNION ALL SELECT 'input_layer', 'settlement_historical_benchmark', count(*) FROM settlement_historical_benchmark
UNION ALL SELECT 'input_layer', 'settlement_renormalization', count(*) FROM settlement_renormalization
UNION ALL SELECT 'semantic_layer', 'benchmark_aco_quarter', count(*) FROM benchmark_aco_quarter
UNION ALL SELECT 'semantic_layer', 'member_month_benchmark', count(*) FROM member_month_benchmark
