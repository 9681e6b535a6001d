-- uses: pairs=id_pairs, with_reasons
SELECT * EXCLUDE (exception_reasons), exception_reasons = '' AS match_flag FROM with_reasons
