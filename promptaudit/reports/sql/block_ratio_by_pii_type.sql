select pii_type, count(*) as total_matches,
       count(*) filter (routing_decision = 'BLOCKED') as blocked_matches,
       ((20000 * blocked_matches + total_matches) // (2 * total_matches)) / 100 as block_pct
from pii_events join audit_events using (event_id)
group by pii_type
