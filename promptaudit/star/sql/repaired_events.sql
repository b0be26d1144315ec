with repairs as (
    from ${usable_log} join ${log_star_reconciliation} using (event_id) where status != 'equal'
), user_keys as (
    select username, min(user_id) as user_id from users group by all
    union all
    select username,
           (select coalesce(max(user_id), 0) from users) + row_number() over (order by username)
    from (select username from repairs except select username from users)
), department_keys as (
    select department_name, min(department_id) as department_id from departments group by all
    union all
    select department_name, (select coalesce(max(department_id), 0) from departments)
                            + row_number() over (order by department_name)
    from (select department_name from repairs except select department_name from departments)
)
select event_id, r.event_timestamp,
       if(status = 'different' and 'username' not in differing_fields,
          e.user_id, u.user_id) as user_id,
       if(status = 'different' and 'department_name' not in differing_fields,
          e.department_id, d.department_id) as department_id,
       r.pii_detected, r.routing_decision, r.prompt_tokens, r.response_tokens, r.cost_usd,
       len(pieces) as finding_count, if(status = 'different', 'updated', 'inserted') as merge_result
from repairs r join user_keys u using (username) join department_keys d using (department_name)
left join audit_events e using (event_id)
union all
select e.*, (select count(*) from pii_events p where p.event_id = e.event_id), 'unchanged'
from audit_events e anti join repairs using (event_id)
