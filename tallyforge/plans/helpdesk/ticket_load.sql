WITH ticket_files AS (
    SELECT file_path, try_cast(body AS JSON) AS ticket
    FROM source_files
    WHERE starts_with(file_path, 'tickets/') AND ends_with(lower(file_path), '.json')
      AND json_type(try_cast(body AS JSON)) = 'OBJECT'
)
SELECT file_path, coalesce(ticket ->> 'ticket_id', parse_filename(file_path, true)) AS ticket_id,
       coalesce(ticket ->> 'title', '') AS title,
       coalesce(ticket ->> 'description', '') AS description,
       coalesce(ticket ->> 'status', '') AS status,
       coalesce(ticket ->> 'priority', '') AS priority,
       coalesce(ticket ->> 'category', '') AS category,
       coalesce(ticket ->> 'department', '') AS department,
       coalesce(ticket ->> 'assigned_to', '') AS assigned_to,
       coalesce(ticket ->> 'created_date', '') AS created_date,
       coalesce(ticket ->> 'updated_date', '') AS updated_date,
       coalesce(ticket ->> 'reporter', '') AS reporter,
       coalesce(array_to_string(ticket ->> '$.tags[*]', ','), '') AS tags
FROM ticket_files
