"""Data quality checks and audits for the raw documents, source table, warehouse and feed."""
