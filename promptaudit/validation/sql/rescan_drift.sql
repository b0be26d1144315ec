with rescanned as (
    select id, log_action, pieces, ${scan_rules} as labels
    from (select *, original_input as scanned_text from ${parsed_log})
    where original_input is not null
)
select id,
       list_sort(list_filter(labels, lambda l: not list_contains(pieces, l))) as added_labels,
       list_sort(list_distinct(list_filter(pieces, lambda p: not list_contains(labels, p))))
           as dropped_labels,
       log_action, if(len(labels) > 0, 'BLOCKED', 'CLEARED') as new_action,
       coalesce(log_action = 'CLEARED' and len(labels) > 0, false) as leaked
from rescanned
where not (list_has_all(labels, pieces) and list_has_all(pieces, labels))
