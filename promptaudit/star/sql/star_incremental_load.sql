with appended as ${unloaded_log},
user_keys as (
    select username, min(user_id) as user_id from users group by all
    union all
    select username,
           (select coalesce(max(user_id), 0) from users) + row_number() over (order by username)
    from (select username from appended except select username from users)
), department_keys as (
    select department_name, min(department_id) as department_id from departments group by all
    union all
    select department_name, (select coalesce(max(department_id), 0) from departments)
                            + row_number() over (order by department_name)
    from (select department_name from appended except select department_name from departments)
)
select event_id, event_timestamp, user_id, department_id, pii_detected, routing_decision,
       prompt_tokens, response_tokens, cost_usd
from appended join user_keys using (username) join department_keys using (department_name)
