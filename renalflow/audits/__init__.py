"""Data quality audits for ward table rows that the jobs would drop, duplicate or misinterpret."""
