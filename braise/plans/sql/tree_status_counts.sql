-- Frequency of each raw status code, NULL included.
select VEGET, count(*) as rows, VEGET is not null as known,
       coalesce(regexp_replace(VEGET, '^\s+|\s+$', '', 'g') = '0', false) as alive
from tree_measures
group by VEGET
