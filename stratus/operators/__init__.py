"""DataFrame-to-DataFrame operators: flattening, matching, reports and analytics."""
