-- The JSON value $1, a review's time, as an alert prints it.
CASE WHEN coalesce($1 ->> '$', '') = '' OR {{json_integer $1}} = 0 THEN 'N/A' ELSE coalesce(
    strftime(make_timestamp({{json_integer $1}}) + INTERVAL 7 HOUR, '%d/%m/%Y %H:%M:%S'),
    strftime(
        TRY_CAST(regexp_extract(
            $1 ->> '$', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$'
        ) AS TIMESTAMP),
        '%d/%m/%Y %H:%M:%S'
    ),
    $1 ->> '$'
) END
