"""DataFrame -> DataFrame operators. They take and return DataFrames, so the
same code serves batch jobs, streaming jobs (where stateless) and tests."""
