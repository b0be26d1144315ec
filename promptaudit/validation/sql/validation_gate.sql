with offences as (
    select 'orphan_user' as check_name, event_id as row_id from ${orphan_check}
    union all
    select if(source_table = 'users', 'user_orphan_department', 'orphan_department'), row_id
    from ${orphan_departments}
    union all select 'impossible_block', event_id from ${impossible_blocks}
    union all select 'cleared_without_cost', event_id from ${cost_sanity}
    union all select 'blocked_with_usage', event_id from ${blocked_with_usage}
    union all select 'orphan_finding', pii_event_id from ${orphan_pii_events}
), checks(check_name, table_name) as (values
    ('orphan_user', 'audit_events'), ('orphan_department', 'audit_events'),
    ('impossible_block', 'audit_events'), ('cleared_without_cost', 'audit_events'),
    ('blocked_with_usage', 'audit_events'), ('user_orphan_department', 'users'),
    ('orphan_finding', 'pii_events')
)
select check_name, row_count as rows_checked, count(row_id) as violations,
       min(row_id) as first_id, count(row_id) = 0 as passed
from checks join ${star_row_counts} using (table_name) left join offences using (check_name)
group by all
