-- Shared step: current reports at the regular sites of the region that has most of them,
-- with ISO week and weekday.  Needs the current_reports step before it.
sess AS (
  SELECT ao, date, pax_count, fng_count, date_trunc('week', date)::DATE AS week_monday,
         isodow(date)::INTEGER AS iso_dow, dayname(date) AS day_of_week
  FROM current_reports WHERE region = (SELECT region FROM current_reports WHERE starts_with(ao, 'ao')
                 GROUP BY region ORDER BY count(DISTINCT ao) DESC, region LIMIT 1) AND starts_with(ao, 'ao'))
