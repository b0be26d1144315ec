with aged as (
    select *, coalesce(log_time < max(log_time) over () - interval 30 days, true) as expired
    from ${parsed_log}
)
select id, log_timestamp, if(expired, null, original_input) as original_input,
       if(expired, null, ai_response) as ai_response, cost_usd, expired
from aged
