"""Column expressions shared by the operators: time parsing, durations, quantiles and joins."""
