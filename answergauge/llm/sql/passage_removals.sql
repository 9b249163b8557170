with
texts as (select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents),
windows as (
    select
        doc_id,
        unnest(range(1, len(words) - 48)) as start,
        unnest([array_to_string(words[i:i + 49], ' ') for i in range(1, len(words) - 48)]) as passage
    from texts
),
repeats as (select doc_id, start from windows qualify doc_id > min(doc_id) over (partition by passage)),
covered as (select distinct doc_id, unnest(range(start, start + 50)) as place from repeats),
kept as (
    select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as kept_text
    from (select doc_id, unnest(words) as word, unnest(range(1, len(words) + 1)) as place from texts)
    anti join covered using (doc_id, place)
    group by doc_id
)
select
    doc_id,
    len(words) as n_words,
    len(words) - coalesce(n_kept, 0) as n_removed,
    sha256(coalesce(kept_text, '')) as kept_sha256
from texts left join kept using (doc_id)
