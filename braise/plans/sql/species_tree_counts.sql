-- Trees, living trees and volume per campaign and species number (exact repeats once).
with t as (select distinct * from tree_measures),
f as (
    select cast(regexp_replace(CAMPAGNE, '^\s+|\s+$', '', 'g') as integer) as CAMPAGNE,
           case when length(regexp_replace(ESPAR, '[^0-9]', '', 'g')) > 0 then try_cast(regexp_replace(ESPAR, '[^0-9]', '', 'g') as integer) end as species,
           coalesce(regexp_replace(VEGET, '^\s+|\s+$', '', 'g') = '0', false) as alive,
           case when regexp_full_match(regexp_replace(V, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') then cast(regexp_replace(V, '^\s+|\s+$', '', 'g') as double) end as V
    from t
)
select CAMPAGNE, species, count(*) as trees, count(*) filter (where alive) as alive,
       coalesce(species >= 51, false) as conifer, coalesce(sum(V), 0) as volume
from f
group by CAMPAGNE, species
