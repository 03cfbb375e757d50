-- Rows reaching, removed by and left after each fire cleaning rule (exact repeats once).
with g as (
    select f.numero, f.departement, regexp_replace(f.code_insee, '^\s+|\s+$', '', 'g') as code_insee, f.date_premiere_alerte,
           f.surface_parcourue_m2, t.latitude_centre, t.longitude_centre
    from (select distinct * from fire_alerts) f
    left join town_centres t on regexp_replace(f.code_insee, '^\s+|\s+$', '', 'g') = regexp_replace(t.code_insee, '^\s+|\s+$', '', 'g')
),
r as (
    select count(*) as n0,
           count(*) filter (where not coalesce(departement in ('971', '972', '973', '974', '976'), false)) as n1,
           count(*) filter (where not coalesce(departement in ('971', '972', '973', '974', '976'), false)
                            and latitude_centre is not null and longitude_centre is not null) as n2,
           count(*) filter (where not coalesce(departement in ('971', '972', '973', '974', '976'), false)
                            and latitude_centre is not null and longitude_centre is not null
                            and date_premiere_alerte is not null) as n3
    from g
)
select 1 as step, 'overseas' as rule, n0 as before, n0 - n1 as removed, n1 as after from r
union all
select 2, 'no_coordinates', n1, n1 - n2, n2 from r
union all
select 3, 'no_alert_time', n2, n2 - n3, n3 from r
