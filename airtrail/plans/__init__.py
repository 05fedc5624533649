"""Jobs: the hourly and rolling pipelines, imports, audits and reports."""
