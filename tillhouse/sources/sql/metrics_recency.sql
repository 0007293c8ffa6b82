loaded_at DESC, temperature DESC, fuel_price DESC, markdown1 DESC, markdown2 DESC, markdown3 DESC,
markdown4 DESC, markdown5 DESC, cpi DESC, unemployment DESC, isholiday DESC
