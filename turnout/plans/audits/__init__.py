"""Data quality audits for the log, the serving tables and the reports."""
