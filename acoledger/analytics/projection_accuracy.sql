-- uses: projected_savings_current
SELECT performance_year, quarter_num, count(*) AS projection_count, avg(miss) AS mean_error,
       avg(abs(miss)) AS mean_absolute_error, median(abs(miss)) AS median_absolute_error,
       max(abs(miss)) AS max_absolute_error,
       count(*) FILTER ((projected_savings_percentage > 0) <> (settlement_savings_percentage > 0)) AS sign_flips
FROM (SELECT *, settlement_savings_percentage_difference AS miss FROM projected_savings_current)
WHERE quarter_num IS NOT NULL AND miss IS NOT NULL
GROUP BY ALL
