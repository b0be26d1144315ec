with d as (
    select department_id, department_name,
           department_name = '' or cost_center = '' as bad,
           case when bad then 'bad_cell'
                when department_id > min(department_id) over (partition by department_name, bad)
                then 'duplicate' else 'loaded' end as outcome
    from departments
), u as (
    select user_id, username,
           case when username = '' or user_role = '' then 'bad_cell'
                when department_id not in (select department_id from d where outcome = 'loaded')
                then 'orphan' else 'loaded' end as outcome
    from users
), e as (
    select event_id, routing_decision,
           case when routing_decision = '' then 'bad_cell'
                when department_id not in (select department_id from d where outcome = 'loaded')
                  or user_id not in (select user_id from u where outcome = 'loaded')
                then 'orphan' else 'loaded' end as outcome
    from audit_events
), p as (
    select pii_event_id, nullif(matched_text, ''),
           case when pii_type = '' then 'bad_cell'
                when event_id not in (select event_id from e where outcome = 'loaded')
                then 'orphan' else 'loaded' end as outcome
    from pii_events
)
select table_name, row_id, outcome, if(outcome = 'loaded', text, null) as stored_text
from (
    select 'departments', department_id, department_name, outcome from d
    union all select 'users', * from u
    union all select 'audit_events', * from e
    union all select 'pii_events', * from p
) judged (table_name, row_id, text, outcome)
