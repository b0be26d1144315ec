-- The `labels` of a `scanned_text` in the enclosing query. RE2's \d, \s, \w and \b know only
-- ASCII, so digits, white space and letters of other scripts are first folded into ASCII ones.
select list_filter([
    if(regexp_matches(folded, '\b\d{3}-\d{2}-\d{4}\b'), 'SSN', null),
    if(regexp_matches(folded, '\b[\w.-]+@[\w.-]+\.\w+\b'), 'Email', null),
    if(regexp_matches(folded, '\(?\d{3}\)?[\s.-]\d{3}[\s.-]\d{4}'), 'Phone', null),
    if(regexp_matches(folded, '\b\d{4}[\s-]\d{4}[\s-]\d{4}[\s-]\d{4}\b'), 'Credit card', null),
    if(regexp_matches(folded, '\b\d{3}-\d{3}-\d{4}\b'), 'Bank account', null),
    if(regexp_matches(folded, '(?i)\brouting\s+number\b'), 'Routing number', null),
    if(regexp_matches(folded, '(?i)account\s+number[\s:]+[\d-]+'), 'Account number', null)
], lambda found: found is not null) as labels
from (
    select regexp_replace(regexp_replace(regexp_replace(scanned_text,
        '\p{Nd}', '0', 'g'),
        '[\pZ\t-\r\x1c-\x1f\x85]', ' ', 'g'),
        '[^\x00-\x7f\PL]|[\p{Nl}\p{No}]', 'x', 'g') as folded
)
where scanned_text is not null
