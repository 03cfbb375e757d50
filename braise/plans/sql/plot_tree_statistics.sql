-- Stand statistics per plot visit (exact tree repeats once) with the visit's site attributes.
with t as (select distinct * from tree_measures),
f as (
    select cast(regexp_replace(CAMPAGNE, '^\s+|\s+$', '', 'g') as integer) as CAMPAGNE, IDP, A, VEGET,
           case when regexp_full_match(regexp_replace(V, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') then cast(regexp_replace(V, '^\s+|\s+$', '', 'g') as double) end as V, case when regexp_full_match(regexp_replace(HTOT, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') then cast(regexp_replace(HTOT, '^\s+|\s+$', '', 'g') as double) end as HTOT, case when regexp_full_match(regexp_replace(AGE, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') then cast(regexp_replace(AGE, '^\s+|\s+$', '', 'g') as double) end as AGE,
           coalesce((case when length(regexp_replace(ESPAR, '[^0-9]', '', 'g')) > 0 then try_cast(regexp_replace(ESPAR, '[^0-9]', '', 'g') as integer) end) >= 51, false) as conifer,
           coalesce(regexp_replace(VEGET, '^\s+|\s+$', '', 'g') = '0', false) as alive,
           (SFCOEUR is not null or SFDORGE is not null or SFGELIV is not null or SFGUI is not null
            or SFPIED is not null) as problem
    from t
),
s as (
    select CAMPAGNE, IDP, count(A) as nb_arbres, count(*) filter (where VEGET is not null) as nb_arbres_renseignes,
           count(*) filter (where alive) as nb_vivants,
           avg(case when conifer then 1.0::double else 0.0::double end) as pct_resineux,
           coalesce(sum(V), 0) as volume_total, avg(HTOT) as hauteur_moyenne, avg(AGE) as age_moyen,
           avg(case when problem then 1.0::double else 0.0::double end) as pct_probleme_sanitaire
    from f
    group by CAMPAGNE, IDP
),
p as (
    select cast(regexp_replace(CAMPAGNE, '^\s+|\s+$', '', 'g') as integer) as CAMPAGNE, IDP, case when regexp_full_match(regexp_replace(XL, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') then cast(regexp_replace(XL, '^\s+|\s+$', '', 'g') as double) end as XL, case when regexp_full_match(regexp_replace(YL, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') then cast(regexp_replace(YL, '^\s+|\s+$', '', 'g') as double) end as YL,
           DATEPOINT, GRECO, SER, PENTEXP, ASPERITE, ACCES, INCID, NINCID, ANPYR, DPYR
    from plot_sites
)
select s.CAMPAGNE, s.IDP, nb_arbres, nb_arbres_renseignes, nb_vivants, pct_resineux, volume_total,
       hauteur_moyenne, age_moyen, pct_probleme_sanitaire,
       case when nb_arbres_renseignes > 0 then 1 - nb_vivants / nb_arbres_renseignes end as pct_mortalite,
       p.XL, p.YL, p.DATEPOINT, p.GRECO, p.SER, p.PENTEXP, p.ASPERITE, p.ACCES, p.INCID, p.NINCID, p.ANPYR, p.DPYR
from s left join p on s.CAMPAGNE = p.CAMPAGNE and s.IDP = p.IDP
