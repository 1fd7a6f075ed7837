"""Release gates and data quality reports for geography and individual fact rows."""
