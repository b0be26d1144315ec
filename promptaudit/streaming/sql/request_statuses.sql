with requests as (select distinct * from prompt_requests),
logged as (from ${request_intake}),
loaded as (
    from logged where log_timestamp is not null and user_id is not null and department is not null
)
select request_id,
       case when message is null then 'no_message'
            when logged.id is null then 'awaiting_reply'
            when loaded.id is null then 'unusable' else 'loaded' end as status,
       loaded.log_timestamp::timestamp as event_timestamp, loaded.user_id as username,
       loaded.department as department_name, loaded.log_action as routing_decision,
       loaded.cost_usd, loaded.pii_count as finding_count
from requests left join logged on logged.id = request_id left join loaded on loaded.id = request_id
