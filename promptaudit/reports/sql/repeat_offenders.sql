select username, department_name, count(*) as blocked_count
from ${named_events}
where routing_decision = 'BLOCKED'
  and event_timestamp + interval 168 hours >= (select max(event_timestamp) from audit_events)
group by all
having blocked_count > 3
