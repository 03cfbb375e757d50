-- Both deliveries cut to 2015-01-01..2024-12-31, appended with repeats kept.
select * from weather_hist where DATE between 20150101 and 20241231
union all
select * from weather_recent where DATE between 20150101 and 20241231
