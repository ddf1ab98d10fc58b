"""DataFrame-level building blocks, parameterised by column name."""
