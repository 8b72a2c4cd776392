-- Once every row has streamed in, the store holds exactly the batch ingest's rows.
{{ingest_trip_files}}
