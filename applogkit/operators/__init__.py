"""DataFrame -> DataFrame jobs, shared by batch reports and streaming queries."""
