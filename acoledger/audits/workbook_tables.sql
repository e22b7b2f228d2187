-- uses: benchmark_historical, benchmark_acpt, benchmark_trend, benchmark_risk_scores
-- uses: expenditures_annual, expenditures_quarterly, expenditures_regional
SELECT 'benchmark_historical' AS model_name, * FROM benchmark_historical
UNION ALL BY NAME SELECT 'benchmark_acpt' AS model_name, * FROM benchmark_acpt
UNION ALL BY NAME SELECT 'benchmark_trend' AS model_name, * FROM benchmark_trend
UNION ALL BY NAME SELECT 'benchmark_risk_scores' AS model_name, * FROM benchmark_risk_scores
UNION ALL BY NAME SELECT 'expenditures_annual' AS model_name, * FROM expenditures_annual
UNION ALL BY NAME SELECT 'expenditures_quarterly' AS model_name, * FROM expenditures_quarterly
UNION ALL BY NAME SELECT 'expenditures_regional' AS model_name, * FROM expenditures_regional
