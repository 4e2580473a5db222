"""Jobs that analyze dashboard metrics: trends, change drivers, targets and drill-downs."""
