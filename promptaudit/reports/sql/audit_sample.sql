select event_id, department_id, routing_decision, count(*) over stratum as stratum_size,
       count(*) over stratum / least(count(*) over stratum, 20) as sample_weight
from audit_events
window stratum as (partition by department_id, routing_decision)
qualify row_number() over (stratum order by sha256('audit:' || event_id)) <= 20
