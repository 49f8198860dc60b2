"""DataFrame -> DataFrame building blocks of the assessment and remote-query jobs."""
