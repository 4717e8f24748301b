"""The portal's batch jobs. Each takes DataFrames, output folders and, if time-dependent, the current time."""
