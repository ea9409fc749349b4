-- Every raw line with silver's columns, or the reason why it is no event.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(line) THEN
        CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END
    END AS doc
    FROM archive_lines
), stamps AS (
    SELECT *, doc ->> '$.created_at' AS stamp,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?' AS iso
    FROM documents
), instants AS (
    SELECT *, TRY_CAST(CASE
        WHEN regexp_full_match(stamp, iso || '(Z|[+-]\d\d:\d\d)') THEN stamp
        WHEN regexp_full_match(stamp, iso) THEN stamp || 'Z'
    END AS TIMESTAMPTZ) AS created_at
    FROM stamps
)
SELECT line_id, file_key, line, doc,
    CASE
        WHEN regexp_full_match(line, '\s*') THEN 'blank'
        WHEN doc IS NULL THEN 'not_object'
        WHEN stamp IS NULL THEN 'no_time'
        WHEN created_at IS NULL THEN 'bad_time'
    END AS reason,
    doc ->> '$.id' AS id,
    created_at,
    doc ->> '$.type' AS event_type,
    doc ->> '$.actor.login' AS actor_login,
    CASE WHEN json_type(doc, '$.actor.id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(doc ->> '$.actor.id' AS BIGINT) END AS actor_id,
    doc ->> '$.repo.name' AS repo_name,
    coalesce(ends_with(doc ->> '$.actor.login', '[bot]'), false) AS is_bot,
    created_at::DATE AS date,
    left(file_key, 10)::DATE AS ingest_date,
    left(file_key, 10)::TIMESTAMPTZ
        + to_hours(regexp_extract(file_key, '-(\d+)\.json', 1)::INT) AS file_hour
FROM instants
