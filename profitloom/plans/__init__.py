"""Jobs that connect operators to sources and decide which intermediate results are materialized for reuse."""
