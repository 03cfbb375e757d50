-- Runs of missing calendar days between consecutive present days of each cell.
with days as (
    select distinct LAMBX, LAMBY, cast(strptime(cast(DATE as varchar), '%Y%m%d') as date) as d
    from (select LAMBX, LAMBY, DATE from weather_hist union all select LAMBX, LAMBY, DATE from weather_recent)
),
nxt as (select LAMBX, LAMBY, d, lead(d) over (partition by LAMBX, LAMBY order by d) as nd from days)
select LAMBX, LAMBY,
       cast(strftime(d + 1, '%Y%m%d') as integer) as gap_start,
       cast(strftime(nd - 1, '%Y%m%d') as integer) as gap_end,
       cast(nd - d - 1 as integer) as missing_days
from nxt
where nd - d > 1
