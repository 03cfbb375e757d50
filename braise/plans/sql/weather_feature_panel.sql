-- Daily per-cell panel: NaN as NULL, exact repeats once, conflicting cell-days left out, 2015-2024,
-- trailing windows that count rows.
with raw as (
    select LAMBX, LAMBY, DATE,
           case when isnan(T) then null else T end as T, case when isnan(FF) then null else FF end as FF,
           case when isnan(HU) then null else HU end as HU, case when isnan(Q) then null else Q end as Q,
           case when isnan(PRELIQ) then null else PRELIQ end as PRELIQ,
           case when isnan(PRENEI) then null else PRENEI end as PRENEI,
           case when isnan(ETP) then null else ETP end as ETP, case when isnan(EVAP) then null else EVAP end as EVAP,
           case when isnan(PE) then null else PE end as PE, case when isnan(SWI) then null else SWI end as SWI,
           case when isnan(SSWI_10J) then null else SSWI_10J end as SSWI_10J,
           case when isnan(WG_RACINE) then null else WG_RACINE end as WG_RACINE,
           case when isnan(SSI) then null else SSI end as SSI,
           case when isnan(TINF_H) then null else TINF_H end as TINF_H,
           case when isnan(TSUP_H) then null else TSUP_H end as TSUP_H
    from (select * from weather_hist union all select * from weather_recent)
    where DATE between 20150101 and 20241231
),
dedup as (select distinct * from raw),
kept as (select * from dedup qualify count(*) over (partition by LAMBX, LAMBY, DATE) = 1),
base as (
    select *, cast(DATE // 10000 as integer) as ANNEE, cast((DATE % 10000) // 100 as integer) as MOIS,
           cast(DATE % 100 as integer) as JOUR
    from kept
)
select LAMBX, LAMBY, DATE, ANNEE, MOIS, JOUR, MOIS as MOIS_NUM,
       T, FF, HU, Q, PRELIQ, PRENEI, ETP, EVAP, PE, SWI, SSWI_10J, WG_RACINE, SSI, TINF_H, TSUP_H,
       cast(ANNEE * 1000 as integer) as YEAR_KEY,
       sum(coalesce(PRELIQ, 0)) over w7 as PLUIE_7J,
       sum(coalesce(PRELIQ, 0)) over w30 as PLUIE_30J,
       avg(T) over w7 as T_MOY_7J,
       max(T) over w7 as T_MAX_7J,
       avg(HU) over w7 as HU_MOY_7J,
       max(FF) over w7 as FF_MAX_7J,
       sum(coalesce(ETP, 0)) over w7 as ETP_7J,
       sum(coalesce(PE, 0)) over w7 as BILAN_HYDRO_7J,
       SWI - lag(SWI, 7) over w as SWI_DIFF_7J,
       cast(sum(case when coalesce(PRELIQ, 0) = 0 then 1 else 0 end) over w30 as bigint) as JOURS_SANS_PLUIE_30J,
       sin(2 * pi() * (MOIS + JOUR / 100) / 12) as SIN_SAISON,
       cos(2 * pi() * (MOIS + JOUR / 100) / 12) as COS_SAISON
from base
window w as (partition by LAMBX, LAMBY order by DATE),
       w7 as (partition by LAMBX, LAMBY order by DATE rows between 6 preceding and current row),
       w30 as (partition by LAMBX, LAMBY order by DATE rows between 29 preceding and current row)
