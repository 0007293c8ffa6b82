SELECT store, dept, date, weekly_sales, isholiday FROM raw_department
