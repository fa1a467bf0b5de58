-- The terms that the reports' definitions share: parsed rows, transactions, latest deliveries,
-- final verdicts, the probabilities of saved forests, and the fields of uploaded lines.
WITH RECURSIVE
raw_rows AS (
    SELECT 'history' AS side, * FROM device_txns
    UNION ALL BY NAME
    SELECT 'feed' AS side, * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at)
    FROM txn_feed
),
read_rows AS (
    SELECT *,
        (flagged_fraud IS NOT DISTINCT FROM 'yes')::INT AS label,
        regexp_extract(location, 'Decimal\(''([0-9.-]+)', 1) AS lat_text,
        regexp_extract(location, ', Decimal\(''([0-9.-]+)', 1) AS lon_text,
        regexp_extract(previous_login_location, 'Decimal\(''([0-9.-]+)', 1) AS prev_lat_text,
        regexp_extract(previous_login_location, ', Decimal\(''([0-9.-]+)', 1) AS prev_lon_text,
        CASE WHEN regexp_matches("timestamp", '^\d\d-\d\d-\d{4}')
            THEN try_strptime(left("timestamp", 10), '%d-%m-%Y')::DATE END AS event_date,
        CASE WHEN regexp_full_match("timestamp", '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):[0-5]\d')
            THEN try_strptime("timestamp", '%d-%m-%Y %H:%M') END AS event_time,
        CASE WHEN isfinite(transaction_amount) THEN transaction_amount END AS amount
    FROM raw_rows
),
featured_rows AS (
    SELECT *,
        TRY_CAST(lat_text AS DECIMAL(10, 0)) AS latitude,
        TRY_CAST(lon_text AS DECIMAL(10, 0)) AS longitude,
        TRY_CAST(prev_lat_text AS DECIMAL(10, 0)) AS prev_latitude,
        TRY_CAST(prev_lon_text AS DECIMAL(10, 0)) AS prev_longitude,
        hour(event_time)::INT AS hour,
        (dayofweek(event_date) + 1)::INT AS day_of_week,
        CASE WHEN abs(TRY_CAST(lat_text AS DOUBLE)) <= 90
                AND abs(TRY_CAST(lon_text AS DOUBLE)) <= 180
            THEN {lat: lat_text::DOUBLE, lon: lon_text::DOUBLE} END AS point,
        CASE WHEN abs(TRY_CAST(prev_lat_text AS DOUBLE)) <= 90
                AND abs(TRY_CAST(prev_lon_text AS DOUBLE)) <= 180
            THEN {lat: prev_lat_text::DOUBLE, lon: prev_lon_text::DOUBLE} END AS prev_point
    FROM read_rows
),
numeric_features AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS feature_no
    FROM (SELECT [
        'transaction_amount', 'frequency', 'response_time', 'access_frequency', 'click_rate',
        'average_session_duration', 'anomaly_score', 'fraud_risk_score',
        'latitude', 'longitude', 'prev_latitude', 'prev_longitude', 'hour', 'day_of_week'
    ] AS names)
),
measures AS (
    SELECT feature AS measure, feature_no AS measure_no FROM numeric_features WHERE feature_no <= 8
),
category_columns AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM (SELECT [
        'device_type', 'connection_type', 'transaction_type', 'currency',
        'authentication_method', 'vpn_usage'
    ] AS names)
),
parsed_rows AS (
    SELECT *,
        [
            transaction_amount, frequency, response_time, access_frequency, click_rate,
            average_session_duration, anomaly_score, fraud_risk_score,
            latitude, longitude, prev_latitude, prev_longitude, hour, day_of_week
        ]::DOUBLE[] AS numbers,
        [
            device_type, connection_type, transaction_type, currency,
            authentication_method, vpn_usage
        ] AS categories,
        len([x FOR x IN numbers IF isfinite(x)]) = 14 AND list_count(categories) = 6 AS usable
    FROM featured_rows
),
history_rows AS (SELECT * FROM parsed_rows WHERE side = 'history'),
txns AS (SELECT DISTINCT ON (txn_id) * FROM history_rows),
messages AS (SELECT * FROM parsed_rows WHERE side = 'feed'),
deliveries AS (
    SELECT * FROM messages
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, message_id DESC) = 1
),
decided_verdicts AS (
    SELECT DISTINCT verdict_id, txn_id, make_timestamp(epoch_us(decided_at)) AS decided_at,
        (flagged_fraud = 'yes')::INT AS verdict_label
    FROM fraud_verdicts WHERE flagged_fraud IS NOT NULL
),
final_verdicts AS (
    SELECT * FROM decided_verdicts
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY decided_at DESC, verdict_id DESC) = 1
),
nodes AS (
    SELECT n.*, seen_frauds / seen_rows AS share, f.feature_no, c.column_no
    FROM forest_nodes n
    LEFT JOIN numeric_features f ON f.feature = n.feature
    LEFT JOIN category_columns c ON c.column_name = n.feature
),
scorable AS (
    SELECT side, txn_id AS row_id, numbers, categories FROM txns WHERE usable
    UNION ALL
    SELECT side, message_id, numbers, categories FROM messages WHERE usable
),
walks AS (
    SELECT side, row_id, model_name, tree_no, node_no FROM scorable, nodes WHERE node_no = 0
    UNION ALL
    SELECT side, row_id, model_name, tree_no,
        CASE WHEN coalesce(numbers[feature_no] > threshold, categories[column_no] = category)
            THEN right_no ELSE left_no END
    FROM walks JOIN nodes USING (model_name, tree_no, node_no) JOIN scorable USING (side, row_id)
    WHERE node_kind <> 'leaf'
),
probabilities AS (
    SELECT side, row_id, model_name, round(avg(share), 9) AS probability
    FROM walks JOIN nodes USING (model_name, tree_no, node_no)
    WHERE node_kind = 'leaf' GROUP BY ALL
),
scored_txns AS (
    SELECT t.*, model_name, probability
    FROM txns t JOIN probabilities p ON p.side = t.side AND p.row_id = t.txn_id
),
message_scores AS (
    SELECT row_id AS message_id, model_name, probability FROM probabilities WHERE side = 'feed'
),
split_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^,"]*))+') THEN [
            CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,"]*)', 1)
        ] END AS fields
    FROM upload_lines
),
headers AS (
    SELECT file_name, line_text AS header_text, fields AS names,
        [lower(name) FOR name IN fields] AS lowered
    FROM split_lines WHERE line_no = 1
),
body_lines AS (
    SELECT *,
        CASE WHEN line_text IN ('', header_text) THEN 'skipped'
            WHEN len(fields) = len(names) THEN 'sound' ELSE 'malformed' END AS status
    FROM split_lines JOIN headers USING (file_name) WHERE line_no > 1
)
