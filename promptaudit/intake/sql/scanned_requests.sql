-- Each distinct request with its labels; null labels for a null message.
select *, ${scan_rules} as labels
from (select distinct *, message as scanned_text from prompt_requests)
