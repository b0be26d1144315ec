-- The raw log with its time read, its label text split, and whether the row can enter the star.
select *,
       case when regexp_full_match(log_timestamp,
                    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 and log_timestamp >= '0001'
            then try_cast(log_timestamp as timestamp) end as log_time,
       list_transform(string_split(coalesce(pii_detected, ''), ','), lambda entry: regexp_replace(
           entry, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) as entries,
       if(len(entries) = 1 and lower(entries[1]) = 'none',
          [], list_filter(entries, lambda entry: entry <> '')) as pieces,
       log_time is not null and user_id is not null and department is not null
           and pii_count is not null and log_action is not null as usable
from request_logs
