select * from (
    select 'audit_events' as source_table, event_id as row_id, department_id from audit_events
    union all
    select 'users', user_id, department_id from users
)
where department_id not in (select department_id from departments)
