-- Each line is a run of fields, written letter:name, that repeats over its rows and columns.
WITH runs (fact, table_code, row_kind, cohorts, headings, fields) AS (VALUES
    ('settlement', '2', 'DETAIL', 4, ['BENCHMARK_PERIOD'], 'A:historical_benchmark B:by3_cms_hcc_risk_score'),
    ('settlement', '2', 'TOTAL', 0, ['BENCHMARK_PERIOD'], 'A:historical_benchmark'),
    ('settlement', '2', 'DETAIL', 4, ['PY'], 'B:py_cms_hcc_risk_score C:capped_risk_ratio
        D:risk_adjusted_historical_benchmark E:national_regional_update_factor
        F:three_way_update_factor G:updated_benchmark H:updated_benchmark_beneficiary_proportion'),
    ('settlement', '2', 'CODE', 0, ['PY'], 'I:updated_benchmark'),
    ('settlement', '3', 'DETAIL', 4, ['PY'], 'C:per_capita_expenditure D:assigned_beneficiary_proportion'),
    ('settlement', '3', 'CODE', 0, ['PY'], 'A:assigned_beneficiaries B:person_years
        E:per_capita_expenditure F:benchmark_per_capita G:total_expenditures
        H:total_benchmark_expenditures I:benchmark_minus_expenditures J:total_savings K:total_losses
        L:minimum_savings_rate M:minimum_loss_rate N:minimum_savings_amount O:minimum_loss_amount
        P:savings_or_losses_realized Q:two_way_blend_benchmark_per_capita
        R:two_way_blend_total_benchmark S:two_way_blend_benchmark_minus_expenditures
        T:guardrail_applies U:total_losses_with_guardrail V:minimum_loss_amount_with_guardrail
        W:losses_realized_with_guardrail X:maximum_sharing_rate Y:quality_score Z:met_quality_standard
        AA:met_alternative_quality_standard BB:met_low_revenue_sharing_criteria CC:final_sharing_rate
        DD:shared_loss_rate EE:shared_savings FF:shared_savings_cap GG:sequestration_adjustment
        HH:earned_performance_payment II:applicable_payment JJ:maximum_aip_recoupment
        KK:aip_recoupment LL:aip_still_owed MM:net_earned_performance_payment NN:shared_losses
        OO:participant_ffs_revenue PP:shared_losses_cap QQ:shared_losses_after_cap
        RR:euc_beneficiary_share SS:euc_year_share TT:euc_adjustment UU:payment_due_to_cms'),
    ('risk', 'A1', 'DETAIL', 5, [NULL], 'A:risk_score_weight B:by3_cms_hcc_risk_score
        C:py_cms_hcc_risk_score D:uncapped_risk_ratio E:by3_demographic_risk_score
        F:py_demographic_risk_score G:demographic_risk_ratio H:aggregate_cap I:final_risk_ratio'),
    ('historical_benchmark', '1', 'DETAIL', 4, ['BY1', 'BY2', 'BY3'], 'A2:person_years
        B:per_capita_expenditures C:cms_hcc_risk_score D:cms_hcc_risk_ratio
        E:national_regional_trend_factor F:trended_per_capita_expenditures
        G:historical_benchmark_before_adjustment H:assigned_beneficiary_proportion'),
    ('historical_benchmark', '1', 'DETAIL', 4, ['BENCHMARK'],
        'G:historical_benchmark_before_adjustment K:adjustment L:historical_benchmark'),
    ('renormalization', 'A2', 'DETAIL', 4, ['BY1', 'BY2', 'BY3', 'PY'],
        'CMS_HCC:cms_hcc_national_mean DEMOGRAPHIC:demographic_national_mean')
)
SELECT fact, table_code, row_kind, enrollment_type,
       if(table_code = 'A1', NULL, split_part(field, ':', 1)) AS section_key,
       coalesce(heading, split_part(field, ':', 1)) AS column_key,
       upper(concat_ws('_', split_part(field, ':', 2),
                       if(len(headings) > 1, heading, NULL),
                       if(fact = 'settlement' AND cohorts > 0, enrollment_type, NULL))) AS field_name,
       if(table_code = '3' AND section_key IN ('P', 'T', 'W', 'Z', 'AA', 'BB', 'II'), 'text', 'numeric')
           AS field_kind
FROM runs,
     unnest(regexp_split_to_array(fields, '\s+')) AS f (field),
     unnest(headings) AS h (heading),
     unnest(if(cohorts = 0, ['total'],
               ['esrd', 'disabled', 'aged_dual', 'aged_non_dual', 'weighted_average'][:cohorts]))
         AS c (enrollment_type)
