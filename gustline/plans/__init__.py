"""Plans that write: the date-partitioned stores and the load pipelines."""
