SELECT slice_year::INT AS slice_year, count(contact_id) AS source_rows, source_rows >= 10 AS loaded,
    IF(loaded, source_rows, 0) AS stored_rows
FROM range(2021, 2027) years(slice_year)
LEFT JOIN contacts_source ON slice_year = least(year(epoch_ms(created_ms)), 2026)
GROUP BY slice_year
