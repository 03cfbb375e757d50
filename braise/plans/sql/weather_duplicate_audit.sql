-- Cell-days delivered more than once, with the number of distinct versions.
with all_rows as (select * from weather_hist union all select * from weather_recent),
versions as (
    select LAMBX, LAMBY, DATE, T, FF, HU, Q, PRELIQ, PRENEI, ETP, EVAP, PE, SWI, SSWI_10J, WG_RACINE, SSI,
           TINF_H, TSUP_H, count(*) as n
    from all_rows
    group by all
)
select LAMBX, LAMBY, DATE, cast(sum(n) as bigint) as copies, cast(count(*) as bigint) as distinct_versions,
       count(*) > 1 as conflicting
from versions
group by LAMBX, LAMBY, DATE
having sum(n) > 1
