"""Row and table operators: cleaning, quality rules, joins and aggregates, profiles,
change feeds, and guards for partitioning and single evaluation."""
