select request_id, labels, len(labels) as pii_count,
       case when labels is null then 'QUARANTINED'
            when len(labels) > 0 then 'BLOCKED' else 'CLEARED' end as decision
from ${scanned_requests}
