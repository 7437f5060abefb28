"""History reports for planners, buyers and billing. Duplicate rows are included unless noted."""
