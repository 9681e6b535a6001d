-- Each run with its summary, or null unless that is one JSON object.
SELECT *, CASE WHEN json_valid(summary_json) THEN
  CASE WHEN json_type(summary_json) = 'OBJECT' THEN summary_json::JSON END END AS doc
FROM run_summaries
