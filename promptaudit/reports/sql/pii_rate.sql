select department_id, count(*) as total_events, sum(pii_detected)::bigint as pii_events,
       sign(sum(pii_detected)) * ((2000 * abs(sum(pii_detected)) + count(*)) // (2 * count(*)))
           / 1000 as pii_rate
from audit_events
group by department_id
