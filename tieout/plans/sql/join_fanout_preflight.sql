-- uses: records
SELECT processor_copies, ledger_copies, count(*) AS ids,
       ids * greatest(1, processor_copies) * greatest(1, ledger_copies) AS pair_rows, min(record_id) AS example_id
FROM (SELECT record_id, count(*) FILTER (feed = 'processor') AS processor_copies,
             count(*) FILTER (feed = 'ledger') AS ledger_copies
      FROM records WHERE record_id IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2
