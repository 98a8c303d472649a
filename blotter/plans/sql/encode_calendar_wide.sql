SELECT unique_key, COLUMNS(* EXCLUDE unique_key)::INT
FROM (
    PIVOT (
        SELECT DISTINCT unique_key,
               lower(unnest(['dow_' || dayname(local_ts), 'month_' || monthname(local_ts), 'hours_' || hour(local_ts)]))
                   AS feature
        FROM homicide_rows
    )
    ON feature IN (
        dow_friday, dow_monday, dow_saturday, dow_sunday, dow_thursday, dow_tuesday, dow_wednesday,
        month_april, month_august, month_december, month_february, month_january, month_july,
        month_june, month_march, month_may, month_november, month_october, month_september,
        hours_0, hours_1, hours_10, hours_11, hours_12, hours_13, hours_14, hours_15, hours_16, hours_17, hours_18,
        hours_19, hours_2, hours_20, hours_21, hours_22, hours_23, hours_3, hours_4, hours_5, hours_6, hours_7,
        hours_8, hours_9
    )
    USING count(*)
)
