mtime DESC NULLS LAST, ingest_ts DESC, log_partition DESC, log_offset DESC
