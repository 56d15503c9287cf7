"""Report, calendar, audit, maintenance and account operators (DataFrame in, DataFrame out)."""
