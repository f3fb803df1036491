"""DataFrame-to-DataFrame operators: joins, reports, feed checks, RFM, scoring."""
