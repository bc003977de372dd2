"""Feature queries over the ward tables that return DataFrames without publishing output."""
