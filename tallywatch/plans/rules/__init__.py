"""Jobs that report on screening rule versions, activity and effectiveness."""
