BETWEEN DATE '2020-01-01' AND DATE '2030-12-30'
