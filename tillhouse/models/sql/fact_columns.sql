s.store, s.dept, s.date, CASE WHEN s.date {{functions/in_calendar}} THEN s.date END AS date_key,
s.weekly_sales, s.isholiday, m.temperature, m.fuel_price,
m.markdown1, m.markdown2, m.markdown3, m.markdown4, m.markdown5, m.cpi, m.unemployment
