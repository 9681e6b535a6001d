SELECT profile_name AS run, amount_tolerance, date_window, 'infinity'::TIMESTAMP AS known_until FROM tolerance_profiles
