SELECT '' AS run, 0.05::DOUBLE AS amount_tolerance, 2 AS date_window, TIMESTAMP '2026-04-01' AS known_until
