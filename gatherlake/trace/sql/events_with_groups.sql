SELECT event_id, group_id, events_raw.group_name AS copied_name, names.group_name
FROM events_raw JOIN ({{group_names}}) names USING (group_id)
