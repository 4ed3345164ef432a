-- Sessions with normalized tags. DuckDB's trim strips all Unicode space separators.
SELECT * REPLACE (
    is_repeat_session <> 0 AS is_repeat_session,
    lower(trim(utm_source)) AS utm_source, lower(trim(utm_campaign)) AS utm_campaign,
    lower(trim(utm_content)) AS utm_content, lower(trim(device_type)) AS device_type
)
FROM website_sessions
