"""Generic DataFrame operators: profiling, quantiles, categorical levels, CV folds and upserts."""
