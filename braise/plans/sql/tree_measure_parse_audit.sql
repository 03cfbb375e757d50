-- Measure values that are present but not plain decimal numbers.
with m as (
    select 'V' as feature, count(*) as rows, count(*) filter (where V is null) as missing,
           count(*) filter (where V is not null
                            and not regexp_full_match(regexp_replace(V, '^\s+|\s+$', '', 'g'),
                                                      '[+-]?[0-9]+(\.[0-9]+)?')) as unreadable
    from tree_measures
    union all
    select 'HTOT' as feature, count(*) as rows, count(*) filter (where HTOT is null) as missing,
           count(*) filter (where HTOT is not null
                            and not regexp_full_match(regexp_replace(HTOT, '^\s+|\s+$', '', 'g'),
                                                      '[+-]?[0-9]+(\.[0-9]+)?')) as unreadable
    from tree_measures
    union all
    select 'AGE' as feature, count(*) as rows, count(*) filter (where AGE is null) as missing,
           count(*) filter (where AGE is not null
                            and not regexp_full_match(regexp_replace(AGE, '^\s+|\s+$', '', 'g'),
                                                      '[+-]?[0-9]+(\.[0-9]+)?')) as unreadable
    from tree_measures
    union all
    select 'C13' as feature, count(*) as rows, count(*) filter (where C13 is null) as missing,
           count(*) filter (where C13 is not null
                            and not regexp_full_match(regexp_replace(C13, '^\s+|\s+$', '', 'g'),
                                                      '[+-]?[0-9]+(\.[0-9]+)?')) as unreadable
    from tree_measures
    union all
    select 'CAMPAGNE' as feature, count(*) as rows, count(*) filter (where CAMPAGNE is null) as missing,
           count(*) filter (where CAMPAGNE is not null
                            and not regexp_full_match(regexp_replace(CAMPAGNE, '^\s+|\s+$', '', 'g'),
                                                      '[+-]?[0-9]+(\.[0-9]+)?')) as unreadable
    from tree_measures
)
select feature, rows, missing, unreadable, rows - missing - unreadable as readable from m
