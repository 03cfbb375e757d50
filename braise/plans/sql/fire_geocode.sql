-- Every fire with the centre of each town sharing its stripped code.
select f.numero, f.departement, regexp_replace(f.code_insee, '^\s+|\s+$', '', 'g') as code_insee, f.date_premiere_alerte,
       f.surface_parcourue_m2, t.latitude_centre, t.longitude_centre
from fire_alerts f
left join town_centres t on regexp_replace(f.code_insee, '^\s+|\s+$', '', 'g') = regexp_replace(t.code_insee, '^\s+|\s+$', '', 'g')
