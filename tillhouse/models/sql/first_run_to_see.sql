CASE WHEN loaded_at < TIMESTAMP '2022-07-01 06:00:00' THEN TIMESTAMP '2022-07-01 06:00:00'
    ELSE TIMESTAMP '2023-01-01 06:00:00' END
