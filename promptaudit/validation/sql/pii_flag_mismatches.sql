with counted as (
    select event_id, pii_detected, routing_decision, count(pii_event_id) as finding_count
    from audit_events left join pii_events using (event_id)
    group by all
)
select *, case when pii_detected <> 0 and finding_count = 0 then 'flag_without_findings'
               when pii_detected = 0 and finding_count > 0 then 'findings_without_flag'
               when pii_detected <> 0 and routing_decision = 'CLEARED' then 'cleared_with_pii'
          end as problem
from counted
where problem is not null
