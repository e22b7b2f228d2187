-- uses: member_month_risk
SELECT year_nbr, enrollment_type, count(*) AS member_month_count,
       avg(risk_score) AS mean_risk_score, avg(medical_paid) AS mean_medical_paid,
       if(count(DISTINCT risk_score) > 1, covar_pop(medical_paid, risk_score) / var_pop(risk_score), NULL)
           AS slope,
       mean_medical_paid - slope * mean_risk_score AS intercept,
       if(count(DISTINCT medical_paid) > 1, slope * slope * var_pop(risk_score) / var_pop(medical_paid), NULL)
           AS r_squared
FROM member_months JOIN member_month_risk USING (aco_id, person_id, data_source, year_month)
WHERE medical_paid IS NOT NULL AND risk_score IS NOT NULL AND enrollment_type IS NOT NULL
GROUP BY 1, 2
