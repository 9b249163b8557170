with recursive
texts as (
    select
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) as words
    from documents
),
places as (
    select doc_id, len(words) as n_words, unnest(words) as word, unnest(range(len(words))) as place from texts
),
sets as (
    select distinct
        doc_id,
        concat_ws(' ', word, lead(word) over onward, lead(word, 2) over onward, lead(word, 3) over onward) as shingle
    from places
    window onward as (partition by doc_id order by place)
    qualify place <= greatest(n_words - 4, 0)
),
entries as (select doc_id, shingle, count(*) over (partition by doc_id) as size from sets),
sizes as (select doc_id, count(shingle) as n_shingles from texts left join sets using (doc_id) group by doc_id),
links as materialized (
    select a.doc_id, b.doc_id as other_id
    from entries a join entries b using (shingle)
    group by a.doc_id, b.doc_id, a.size, b.size
    having 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached as (
    select doc_id, doc_id as other_id from texts
    union
    select reached.doc_id, links.other_id from reached join links on links.doc_id = reached.other_id
)
select doc_id, n_shingles, min(other_id) as component_id
from sizes join reached using (doc_id)
group by doc_id, n_shingles
