with types as (
    select user_id, pii_type, count(*) as n
    from pii_events join audit_events using (event_id) group by all
), exposure as (
    select user_id, sum(n)::bigint as findings,
           first(pii_type order by n desc, pii_type) as top_pii_type
    from types group by all
)
select user_id, username, count(event_id) as total_events,
       count(*) filter (routing_decision = 'BLOCKED') as blocked_count,
       coalesce(sum(cost_usd), 0)::double as total_cost, coalesce(findings, 0) as finding_count,
       max(event_timestamp) filter (routing_decision = 'BLOCKED') as last_blocked_at, top_pii_type
from users left join audit_events using (user_id) left join exposure using (user_id)
group by user_id, username, findings, top_pii_type
