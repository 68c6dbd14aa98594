SELECT * FROM enriched_records
