select 'departments' as table_name, count(*) as row_count from departments
union all select 'users', count(*) from users
union all select 'audit_events', count(*) from audit_events
union all select 'pii_events', count(*) from pii_events
