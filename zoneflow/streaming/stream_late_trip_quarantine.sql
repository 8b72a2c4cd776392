-- Streamed trips outside their delivery month: the same rows as the batch late-trip report.
{{late_trip_records}}
