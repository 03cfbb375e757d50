-- Geocoded fire rows and those left without coordinates, per department.
with g as (
    select f.numero, f.departement, regexp_replace(f.code_insee, '^\s+|\s+$', '', 'g') as code_insee, f.date_premiere_alerte,
           f.surface_parcourue_m2, t.latitude_centre, t.longitude_centre
    from fire_alerts f
    left join town_centres t on regexp_replace(f.code_insee, '^\s+|\s+$', '', 'g') = regexp_replace(t.code_insee, '^\s+|\s+$', '', 'g')
)
select departement, count(*) as rows,
       count(*) filter (where latitude_centre is null or longitude_centre is null) as missing,
       (count(*) filter (where latitude_centre is null or longitude_centre is null)) / count(*) as share
from g
group by departement
