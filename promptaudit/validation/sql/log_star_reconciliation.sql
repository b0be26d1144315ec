with star as (
    select e.*, username, department_name
    from audit_events e
    left join users u on u.user_id = e.user_id
    left join departments d on d.department_id = e.department_id
), compared as (
    select coalesce(s.event_id, l.id) as event_id,
           case when s.event_id is null then 'missing_in_star'
                when l.id is null then 'missing_in_log' end as missing,
           list_filter([
               if(event_timestamp = log_time, null, 'event_timestamp'),
               if(username = l.user_id, null, 'username'),
               if(department_name = department, null, 'department_name'),
               if(s.pii_detected = (pii_count > 0)::int, null, 'pii_detected'),
               if(routing_decision = log_action, null, 'routing_decision'),
               if(prompt_tokens = coalesce(input_tokens, 0), null, 'prompt_tokens'),
               if(response_tokens = coalesce(output_tokens, 0), null, 'response_tokens'),
               if(s.cost_usd = coalesce(l.cost_usd, 0), null, 'cost_usd')
           ], lambda field: field is not null) as fields
    from star s full join ${parsed_log} l on l.id = s.event_id
)
select event_id, coalesce(missing, if(len(fields) > 0, 'different', 'equal')) as status,
       if(missing is null, fields, []) as differing_fields
from compared
where event_id between (select min(id) from request_logs) and (select max(event_id) from audit_events)
