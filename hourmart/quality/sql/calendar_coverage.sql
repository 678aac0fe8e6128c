WITH booked AS (
    SELECT date_trunc('month', entry_date)::DATE AS month, count(*) AS entries
    FROM src_timesheet_entries WHERE is_approved GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM booked
)
SELECT month AS date_key, month AS report_month, year(month)::INT AS year,
    month(month)::INT AS month_number, rpad(monthname(month), 9, ' ') AS month_name,
    monthname(month)[1:3] AS month_short, quarter(month)::INT AS quarter,
    format('Q{}', quarter(month)) AS quarter_name, strftime(month, '%Y%m')::INT AS year_month_int,
    strftime(month, '%Y-%m') AS year_month_str, coalesce(entries, 0) AS entries,
    year(month) BETWEEN 2020 AND 2030 AS in_calendar
FROM calendar LEFT JOIN booked USING (month)
