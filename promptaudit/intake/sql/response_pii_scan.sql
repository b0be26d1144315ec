with scanned as (
    select reply_id, request_id, ${scan_rules} as response_labels
    from (select distinct *, ai_response as scanned_text from model_replies)
)
select reply_id, request_id, response_labels,
       if(labels is null, null, list_filter(response_labels, lambda l: not list_contains(labels, l)))
           as new_labels
from scanned left join ${scanned_requests} using (request_id)
where len(response_labels) > 0
