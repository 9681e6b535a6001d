-- One run per date window, at the widest amount tolerance of the grid.
SELECT days AS run, 10 / 100 AS amount_tolerance, days::INT AS date_window, 'infinity'::TIMESTAMP AS known_until
FROM range(8) windows(days)
