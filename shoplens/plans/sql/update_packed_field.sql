-- Each packed record with its first orderCount piece set to orderCount=0.
WITH s AS (
  SELECT rec_id, record, string_split(regexp_replace(record, '[|]+$', ''), '|') AS pieces FROM packed_metrics
), pos AS (
  SELECT rec_id, record, pieces,
         list_position(list_transform(pieces, lambda x: split_part(x, '=', 1)), 'orderCount') AS hit
  FROM s
)
SELECT rec_id,
       CASE WHEN record IS NULL THEN NULL
            WHEN regexp_replace(record, '[|]+$', '') = '' THEN ''
            ELSE array_to_string(list_transform(generate_series(1, len(pieces)),
                   lambda k: CASE WHEN k = hit THEN 'orderCount=0' ELSE pieces[k] END), '|') END AS record
FROM pos
