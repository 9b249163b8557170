select
    doc_id,
    first_value(doc_id) over best_first as keep_id,
    count(*) over (partition by content) as group_size,
    row_number() over best_first = 1 as kept,
    sha256(content) as text_sha256
from (
    select
        doc_id,
        length(coalesce(text, '')) as code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
    from documents
)
window best_first as (partition by content order by code_points desc, doc_id nulls last)
