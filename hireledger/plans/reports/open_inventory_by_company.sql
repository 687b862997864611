SELECT day AS month_end, company, count(*) AS open_jobs,
    coalesce(sum(fee_amount), 0)::DECIMAL(28, 2) AS open_fees, (day - min(open_date))::INT AS oldest_days
FROM jobs_days
WHERE day = last_day(day) AND day BETWEEN DATE '2023-03-31' AND DATE '2025-09-30' AND $in_inventory
GROUP BY day, company
