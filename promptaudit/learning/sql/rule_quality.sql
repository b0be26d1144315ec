with judged as materialized (
    select request_id, labels, arg_max(has_pii, review_id) as has_pii
    from ${scanned_requests} join prompt_reviews using (request_id)
    where has_pii is not null and message is not null
    group by request_id, labels
), flags as (
    select unnest(list_append(labels, 'ANY')) as rule_name, has_pii from judged where len(labels) > 0
), rules as (
    select unnest(['SSN', 'Email', 'Phone', 'Credit card', 'Bank account', 'Routing number',
                   'Account number', 'ANY']) as rule_name
)
select rule_name, count(has_pii) as flagged, count(*) filter (has_pii) as confirmed,
       confirmed / nullif(flagged, 0) as precision_rate,
       confirmed / nullif((select count(*) from judged where has_pii), 0) as recall_rate
from rules left join flags using (rule_name)
group by rule_name
