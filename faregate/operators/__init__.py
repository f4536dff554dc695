"""DataFrame-to-DataFrame operators: rules, filters, reshaping, profiles and reports."""
