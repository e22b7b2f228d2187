-- uses: preferred_fields
SELECT aco_id, performance_year,
       max(number) FILTER (field = 'assigned_beneficiaries') AS assigned_beneficiaries,
       max(number) FILTER (field = 'person_years') AS person_years,
       max(number) FILTER (field = 'per_capita_expenditure_esrd') AS per_capita_expenditure_esrd,
       max(number) FILTER (field = 'per_capita_expenditure_disabled') AS per_capita_expenditure_disabled,
       max(number) FILTER (field = 'per_capita_expenditure_aged_dual') AS per_capita_expenditure_aged_dual,
       max(number) FILTER (field = 'per_capita_expenditure_aged_non_dual') AS per_capita_expenditure_aged_non_dual,
       max(number) FILTER (field = 'assigned_beneficiary_proportion_esrd') AS assigned_beneficiary_proportion_esrd,
       max(number) FILTER (field = 'assigned_beneficiary_proportion_disabled') AS assigned_beneficiary_proportion_disabled,
       max(number) FILTER (field = 'assigned_beneficiary_proportion_aged_dual') AS assigned_beneficiary_proportion_aged_dual,
       max(number) FILTER (field = 'assigned_beneficiary_proportion_aged_non_dual') AS assigned_beneficiary_proportion_aged_non_dual,
       max(number) FILTER (field = 'per_capita_expenditure') AS per_capita_expenditure,
       max(number) FILTER (field = 'benchmark_per_capita') AS benchmark_per_capita,
       max(number) FILTER (field = 'total_expenditures') AS total_expenditures,
       max(number) FILTER (field = 'total_benchmark_expenditures') AS total_benchmark_expenditures,
       max(number) FILTER (field = 'benchmark_minus_expenditures') AS benchmark_minus_expenditures,
       max(number) FILTER (field = 'total_savings') AS total_savings,
       max(number) FILTER (field = 'total_losses') AS total_losses,
       max(number) FILTER (field = 'minimum_savings_rate') AS minimum_savings_rate,
       max(number) FILTER (field = 'minimum_loss_rate') AS minimum_loss_rate,
       max(number) FILTER (field = 'minimum_savings_amount') AS minimum_savings_amount,
       max(number) FILTER (field = 'minimum_loss_amount') AS minimum_loss_amount,
       max(text) FILTER (field = 'savings_or_losses_realized') AS savings_or_losses_realized,
       max(number) FILTER (field = 'two_way_blend_benchmark_per_capita') AS two_way_blend_benchmark_per_capita,
       max(number) FILTER (field = 'two_way_blend_total_benchmark') AS two_way_blend_total_benchmark,
       max(number) FILTER (field = 'two_way_blend_benchmark_minus_expenditures') AS two_way_blend_benchmark_minus_expenditures,
       max(text) FILTER (field = 'guardrail_applies') AS guardrail_applies,
       max(number) FILTER (field = 'total_losses_with_guardrail') AS total_losses_with_guardrail,
       max(number) FILTER (field = 'minimum_loss_amount_with_guardrail') AS minimum_loss_amount_with_guardrail,
       max(text) FILTER (field = 'losses_realized_with_guardrail') AS losses_realized_with_guardrail,
       max(number) FILTER (field = 'maximum_sharing_rate') AS maximum_sharing_rate,
       max(number) FILTER (field = 'quality_score') AS quality_score,
       max(text) FILTER (field = 'met_quality_standard') AS met_quality_standard,
       max(text) FILTER (field = 'met_alternative_quality_standard') AS met_alternative_quality_standard,
       max(text) FILTER (field = 'met_low_revenue_sharing_criteria') AS met_low_revenue_sharing_criteria,
       max(number) FILTER (field = 'final_sharing_rate') AS final_sharing_rate,
       max(number) FILTER (field = 'shared_loss_rate') AS shared_loss_rate,
       max(number) FILTER (field = 'shared_savings') AS shared_savings,
       max(number) FILTER (field = 'shared_savings_cap') AS shared_savings_cap,
       max(number) FILTER (field = 'sequestration_adjustment') AS sequestration_adjustment,
       max(number) FILTER (field = 'earned_performance_payment') AS earned_performance_payment,
       max(text) FILTER (field = 'applicable_payment') AS applicable_payment,
       max(number) FILTER (field = 'maximum_aip_recoupment') AS maximum_aip_recoupment,
       max(number) FILTER (field = 'aip_recoupment') AS aip_recoupment,
       max(number) FILTER (field = 'aip_still_owed') AS aip_still_owed,
       max(number) FILTER (field = 'net_earned_performance_payment') AS net_earned_performance_payment,
       max(number) FILTER (field = 'shared_losses') AS shared_losses,
       max(number) FILTER (field = 'participant_ffs_revenue') AS participant_ffs_revenue,
       max(number) FILTER (field = 'shared_losses_cap') AS shared_losses_cap,
       max(number) FILTER (field = 'shared_losses_after_cap') AS shared_losses_after_cap,
       max(number) FILTER (field = 'euc_beneficiary_share') AS euc_beneficiary_share,
       max(number) FILTER (field = 'euc_year_share') AS euc_year_share,
       max(number) FILTER (field = 'euc_adjustment') AS euc_adjustment,
       max(number) FILTER (field = 'payment_due_to_cms') AS payment_due_to_cms
FROM preferred_fields WHERE table_code = '3'
GROUP BY ALL
