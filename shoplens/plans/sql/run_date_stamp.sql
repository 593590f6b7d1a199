-- Every packed record stamped with the run date 2017-10-29.
SELECT rec_id, exported_at, record, '2017-10-29' AS run_date FROM packed_metrics
