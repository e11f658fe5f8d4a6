"""Writers of the job's outputs: the leads table and the dead-letter files."""
