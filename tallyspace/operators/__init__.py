"""DataFrame operators: word statistics, class frequencies and point-set geometry."""
