select id, log_timestamp,
       list_filter([
           if(log_timestamp is null, 'null_timestamp', null),
           if(log_timestamp is not null and log_time is null, 'bad_timestamp', null),
           if(user_id is null, 'null_user', null),
           if(department is null, 'null_department', null),
           if(pii_count is null, 'null_pii_count', null),
           if(log_action is null, 'null_action', null)
       ], lambda reason: reason is not null) as reasons
from ${parsed_log}
where not usable
