SELECT *, count(*) OVER (PARTITION BY store, dept, date) AS copies
FROM raw_department
WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store, dept, date ORDER BY loaded_at DESC, weekly_sales DESC, isholiday DESC
) = 1
