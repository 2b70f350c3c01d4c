"""Table-level operators: ``f(df, ...) -> DataFrame`` jobs built on the expressions."""
