select * from (
    select 'daily_usage', 'operational', count(*) from ${daily_usage}
    union all select 'top_blocked_departments', 'operational', count(*) from ${top_blocked_departments}
    union all select 'cost_per_user_ranked', 'operational', count(*) from ${cost_per_user_ranked}
    union all select 'block_ratio_by_pii_type', 'operational', count(*) from ${block_ratio_by_pii_type}
    union all select 'pii_rate', 'risk_quality', count(*) from ${pii_rate}
    union all select 'repeat_offenders_7d', 'risk_quality', count(*) from ${repeat_offenders}
    union all select 'cost_outliers', 'risk_quality', count(*) from ${cost_outliers}
    union all select 'pii_rate_mom_trend', 'risk_quality', count(*) from ${pii_rate_mom_trend}
    union all select 'orphan_check', 'validation', count(*) from ${orphan_check}
    union all select 'impossible_blocks', 'validation', count(*) from ${impossible_blocks}
    union all select 'cost_sanity', 'validation', count(*) from ${cost_sanity}
) as published(report_name, category, row_count)
