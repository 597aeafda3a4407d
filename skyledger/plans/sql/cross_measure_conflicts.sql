SELECT station_id, observation_date, rule_name, tmax_c, tmin_c, tavg_c, precipitation_mm, snowfall_mm
FROM (SELECT *, tmin_c > tmax_c AS tmin_above_tmax,
             tavg_c > tmax_c OR tavg_c < tmin_c AS tavg_outside_range,
             snowfall_mm > 0 AND tmin_c >= 7 AS warm_snow,
             snowfall_mm > 0 AND precipitation_mm = 0 AS snow_without_precipitation
      FROM station_days)
UNPIVOT (broken FOR rule_name IN (
    tmin_above_tmax, tavg_outside_range, warm_snow, snow_without_precipitation))
WHERE broken
