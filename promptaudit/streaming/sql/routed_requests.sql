select request_id, received_at, user_id, department,
       if(len(labels) > 0, array_to_string(labels, ', '), 'none') as pii_detected,
       len(labels) as pii_count, if(len(labels) > 0, 'BLOCKED', 'CLEARED') as log_action
from ${scanned_requests}
where message is not null
