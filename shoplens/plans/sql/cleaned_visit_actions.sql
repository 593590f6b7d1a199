-- Typed action rows: known user, strictly parsed time, every list token empty or an integer.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM visit_actions
), ok AS (
  SELECT * FROM t
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
    AND coalesce(regexp_full_match(order_category_ids, ' *([+-]?[0-9]+ *)?(, *([+-]?[0-9]+ *)?)*'), true)
    AND coalesce(regexp_full_match(order_product_ids, ' *([+-]?[0-9]+ *)?(, *([+-]?[0-9]+ *)?)*'), true)
    AND coalesce(regexp_full_match(pay_category_ids, ' *([+-]?[0-9]+ *)?(, *([+-]?[0-9]+ *)?)*'), true)
    AND coalesce(regexp_full_match(pay_product_ids, ' *([+-]?[0-9]+ *)?(, *([+-]?[0-9]+ *)?)*'), true)
)
SELECT CAST(date AS DATE) AS date, user_id, session_id, page_id, ts AS action_time, search_keyword,
       CASE WHEN click_category_id = 0 THEN NULL ELSE click_category_id END AS click_category_id,
       click_product_id,
       coalesce(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: trim(x)),
                lambda x: x <> ''), lambda x: CAST(x AS BIGINT)), []) AS order_category_ids,
       coalesce(list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: trim(x)),
                lambda x: x <> ''), lambda x: CAST(x AS BIGINT)), []) AS order_product_ids,
       coalesce(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: trim(x)),
                lambda x: x <> ''), lambda x: CAST(x AS BIGINT)), []) AS pay_category_ids,
       coalesce(list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: trim(x)),
                lambda x: x <> ''), lambda x: CAST(x AS BIGINT)), []) AS pay_product_ids,
       city_id
FROM ok
