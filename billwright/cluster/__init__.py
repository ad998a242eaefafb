"""Working with the cluster: sessions, shared scratch space and the spread of rows over tasks."""
