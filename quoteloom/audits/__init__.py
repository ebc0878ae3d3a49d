"""Data quality and completeness audits for the endpoint, the topic and the stores."""
