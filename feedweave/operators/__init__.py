"""DataFrame -> DataFrame operators.  They take and return DataFrames, read no
paths and hold no state, so batch jobs and streaming queries share them."""
