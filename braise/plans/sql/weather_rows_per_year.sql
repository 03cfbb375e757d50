-- Rows per year in each delivery and in total.
with y as (
    select cast(DATE // 10000 as integer) as year, 1 as h, 0 as r from weather_hist
    union all
    select cast(DATE // 10000 as integer) as year, 0 as h, 1 as r from weather_recent
)
select year, cast(sum(h) as bigint) as hist_rows, cast(sum(r) as bigint) as recent_rows,
       cast(count(*) as bigint) as rows
from y
group by year
