-- uses: load_processor_csv
SELECT *, '' AS run, 0.05::DOUBLE AS amount_tolerance, 2 AS date_window FROM load_processor_csv
